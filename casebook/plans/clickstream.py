"""Web clickstream: visits, funnels, product popularity and the per-visit summary.

``page_events`` is the event log (exact repeated rows count once),
``site_users`` maps cookies to people and ``page_hierarchy`` names pages and
products.  Visit-level jobs first de-duplicate (an aggregate over all six columns,
combined map-side) and then aggregate per visit, again combined map-side, so
a visit holding a large share of the rows reaches the visit shuffle as one
partial row per task.  The page lookup is a fixed 13-row table that the
optimizer broadcasts by size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casebook.functions import half_up_ratio, month_start
from casebook.operators.relational import expand_series, ranked_top
from casebook.session import output_path
from casebook.sources import lookup_table, replace_table, scan_table

# Event type codes and their names.
EVENT_NAMES = [
    (1, "Page View"),
    (2, "Add to Cart"),
    (3, "Purchase"),
    (4, "Ad Impression"),
    (5, "Ad Click"),
]
PAGE_VIEW, ADD_TO_CART, PURCHASE, AD_IMPRESSION, AD_CLICK = 1, 2, 3, 4, 5
CHECKOUT_PAGE_ID = 12
EVENT_COLUMNS = ["visit_id", "cookie_id", "page_id", "event_type", "sequence_number", "event_time"]


def distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct event rows."""
    return scan_table(spark, data_dir, "page_events").select(*EVENT_COLUMNS).distinct()


def unique_events(events: DataFrame) -> DataFrame:
    """Distinct event rows of an event DataFrame."""
    return events.select(*EVENT_COLUMNS).distinct()


def event_names(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(EVENT_NAMES, "event_type int, event_name string")


def _is(code: int) -> F.Column:
    return F.col("event_type") == code


def user_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct people (not cookies)."""
    return scan_table(spark, data_dir, "site_users").agg(F.count_distinct("user_id").alias("users"))


def cookies_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean distinct cookies per person, 2 decimals."""
    users = scan_table(spark, data_dir, "site_users")
    per = users.groupBy("user_id").agg(F.count_distinct("cookie_id").alias("cookies"))
    agg = per.agg(F.count(F.lit(1)).alias("users"), F.sum("cookies").alias("cookies"))
    return agg.select("users", half_up_ratio("cookies", "users", 2, 10).alias("avg_cookies"))


def visits_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct visits per month number of event time, years pooled."""
    ev = scan_table(spark, data_dir, "page_events").filter(F.col("event_time").isNotNull())
    return ev.groupBy(F.month("event_time").alias("month_number")).agg(F.count_distinct("visit_id").alias("visits"))


def approx_cookies_by_month(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct cookies and visits per calendar month (HyperLogLog++ sketches)."""
    ev = scan_table(spark, data_dir, "page_events").filter(F.col("event_time").isNotNull())
    return ev.groupBy(month_start("event_time").alias("month_start")).agg(
        F.approx_count_distinct("cookie_id", rsd).alias("cookies"),
        F.approx_count_distinct("visit_id", rsd).alias("visits"),
    )


def events_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct events per event type, with its name (NULL for unknown codes)."""
    counts = distinct_events(spark, data_dir).groupBy("event_type").agg(F.count(F.lit(1)).alias("events"))
    return counts.join(F.broadcast(event_names(spark)), "event_type", "left").select("event_type", "event_name", "events")


def _per_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = unique_events(scan_table(spark, data_dir, "page_events"))
    return ev.groupBy("visit_id").agg(
        F.count_if(_is(PURCHASE)).alias("purchases"),
        F.count_if(_is(PAGE_VIEW) & (F.col("page_id") == CHECKOUT_PAGE_ID)).alias("checkout_views"),
    )


def _check_grain(grain: str) -> None:
    if grain not in ("event", "visit"):
        raise ValueError(f"grain must be 'event' or 'visit', not {grain!r}")


def purchase_rate(spark: SparkSession, data_dir: str, grain: str = "event") -> DataFrame:
    """Purchases as a percentage of all visits; ``grain='visit'`` counts purchasing visits."""
    _check_grain(grain)
    per = _per_visit(spark, data_dir)
    numerator = F.sum("purchases") if grain == "event" else F.count_if(F.col("purchases") > 0)
    agg = per.agg(F.count(F.lit(1)).alias("visits"), numerator.cast("bigint").alias("purchases"))
    return agg.select("visits", "purchases", half_up_ratio(F.col("purchases") * 100, "visits", 2, 10).alias("pct"))


def checkout_abandonment(spark: SparkSession, data_dir: str, grain: str = "event") -> DataFrame:
    """Checkout views in visits without a purchase, as a percentage of all visits."""
    _check_grain(grain)
    per = _per_visit(spark, data_dir)
    abandoned = F.col("purchases") == 0
    numerator = (
        F.sum(F.when(abandoned, F.col("checkout_views")).otherwise(0))
        if grain == "event"
        else F.count_if(abandoned & (F.col("checkout_views") > 0))
    )
    agg = per.agg(F.count(F.lit(1)).alias("visits"), numerator.cast("bigint").alias("abandoned"))
    return agg.select("visits", "abandoned", half_up_ratio(F.col("abandoned") * 100, "visits", 2, 10).alias("pct"))


def top_pages(spark: SparkSession, data_dir: str, k: int = 3, event_type: int | None = None) -> DataFrame:
    """The k pages with the most distinct events (optionally of one type)."""
    ev = distinct_events(spark, data_dir).filter(F.col("page_id").isNotNull())
    if event_type is not None:
        ev = ev.filter(_is(event_type))
    counts = ev.groupBy("page_id").agg(F.count(F.lit(1)).alias("events"))
    top = ranked_top(counts, "events", "page_id", k)
    pages = lookup_table(spark, data_dir, "page_hierarchy").select("page_id", "page_name")
    return top.join(pages, "page_id", "left").select("position", "page_id", "page_name", "events")


def category_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views and cart adds per product category."""
    ev = distinct_events(spark, data_dir)
    pages = lookup_table(spark, data_dir, "page_hierarchy").filter(F.col("product_category").isNotNull())
    joined = ev.join(pages.select("page_id", "product_category"), "page_id")
    return joined.groupBy("product_category").agg(
        F.count_if(_is(PAGE_VIEW)).cast("bigint").alias("views"),
        F.count_if(_is(ADD_TO_CART)).cast("bigint").alias("cart_adds"),
    )


def _visit_pages(spark: SparkSession, data_dir: str, event_types: tuple[int, ...]) -> DataFrame:
    """Distinct events of some types counted per visit and page, with the visit's purchases beside each row.

    The page events are scanned and de-duplicated once.  A visit has one row here per distinct
    page it touched (a number the site's pages bound), so the visit window stays small however
    many events the visit holds.
    """
    wanted = scan_table(spark, data_dir, "page_events").filter(F.col("event_type").isin(*event_types))
    ev = unique_events(wanted)
    per_page = ev.groupBy("visit_id", "page_id").agg(
        F.count_if(_is(PAGE_VIEW)).alias("views"),
        F.count_if(_is(ADD_TO_CART)).alias("adds"),
        F.count_if(_is(PURCHASE)).alias("page_purchases"),
    )
    visit_purchases = F.when(
        F.col("visit_id").isNotNull(), F.sum("page_purchases").over(Window.partitionBy("visit_id"))
    ).otherwise(F.lit(0))
    return per_page.withColumn("purchases", visit_purchases)


def _carts_with_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cart adds per visit and page beside the visit's purchase events."""
    return _visit_pages(spark, data_dir, (ADD_TO_CART, PURCHASE)).filter(F.col("adds") > 0).select("visit_id", "page_id", "adds", "purchases")


def top_purchased_products(spark: SparkSession, data_dir: str, k: int = 3, grain: str = "event") -> DataFrame:
    """The k products most often carted in visits with a purchase.

    ``grain='event'`` counts a cart add once per purchase event of its visit;
    ``'visit'`` once when the visit has any purchase.
    """
    _check_grain(grain)
    joined = _carts_with_purchases(spark, data_dir).filter(F.col("purchases") > 0)
    weight = F.col("adds") * (F.col("purchases") if grain == "event" else F.lit(1))
    pages = lookup_table(spark, data_dir, "page_hierarchy").filter(F.col("product_id").isNotNull())
    per_product = (
        joined.join(pages.select("page_id", "product_id", "page_name"), "page_id")
        .groupBy("product_id", "page_name")
        .agg(F.sum(weight).cast("bigint").alias("cart_adds"))
    )
    return ranked_top(per_product, "cart_adds", "product_id", k).select("position", "product_id", "page_name", "cart_adds")


def _page_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page: views, cart adds, and cart adds made in visits with a purchase (``purchased``)."""
    return _visit_pages(spark, data_dir, (PAGE_VIEW, ADD_TO_CART, PURCHASE)).groupBy("page_id").agg(
        F.sum("views").alias("views"),
        F.sum("adds").alias("cart_adds"),
        F.sum(F.when(F.col("purchases") > 0, F.col("adds")).otherwise(0)).alias("purchased"),
    )


def _funnel_columns() -> list[F.Column]:
    return [
        F.coalesce("views", F.lit(0)).cast("bigint").alias("views"),
        F.coalesce("cart_adds", F.lit(0)).cast("bigint").alias("cart_adds"),
        F.coalesce("purchased", F.lit(0)).cast("bigint").alias("purchased"),
        (F.coalesce("cart_adds", F.lit(0)) - F.coalesce("purchased", F.lit(0))).cast("bigint").alias("abandoned"),
    ]


def product_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product page: views, cart adds, and cart adds purchased or abandoned."""
    pages = lookup_table(spark, data_dir, "page_hierarchy").filter(F.col("product_id").isNotNull())
    out = pages.select("page_id", "product_id", "page_name", "product_category").join(
        _page_funnel(spark, data_dir), "page_id", "left"
    )
    return out.select("product_id", "page_name", "product_category", *_funnel_columns())


def category_purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product funnel summed per product category: views, cart adds, adds purchased and abandoned.

    Only the per-page totals (one row per page) meet the page lookup, so the
    category roll-up adds no shuffle of events.
    """
    pages = lookup_table(spark, data_dir, "page_hierarchy").filter(
        F.col("product_id").isNotNull() & F.col("product_category").isNotNull()
    )
    joined = pages.select("page_id", "product_category").join(_page_funnel(spark, data_dir), "page_id", "left")
    sums = joined.groupBy("product_category").agg(
        *[F.sum(F.coalesce(c, F.lit(0))).alias(c) for c in ("views", "cart_adds", "purchased")]
    )
    return sums.select("product_category", *_funnel_columns())


# --------------------------------------------------------------------------- visit summary

VISIT_SUMMARY_COLUMNS = [
    "visit_id",
    "cookie_id",
    "user_id",
    "visit_start",
    "page_views",
    "cart_adds",
    "purchase",
    "impressions",
    "clicks",
    "cart_products",
]


def visit_rollup(events: DataFrame, pages: DataFrame) -> DataFrame:
    """Per-visit totals over distinct events (no user yet); the carted pages stay a sorted array."""
    named = events.join(pages.select("page_id", "page_name"), "page_id", "left")
    cart = F.when(_is(ADD_TO_CART) & F.col("page_name").isNotNull(), F.struct("sequence_number", "page_id", "page_name"))
    return named.groupBy("visit_id").agg(
        F.min("cookie_id").alias("cookie_id"),
        F.min("event_time").alias("visit_start"),
        F.count_if(_is(PAGE_VIEW)).cast("bigint").alias("page_views"),
        F.count_if(_is(ADD_TO_CART)).cast("bigint").alias("cart_adds"),
        (F.count_if(_is(PURCHASE)) > 0).alias("purchase"),
        F.count_if(_is(AD_IMPRESSION)).cast("bigint").alias("impressions"),
        F.count_if(_is(AD_CLICK)).cast("bigint").alias("clicks"),
        F.array_sort(F.collect_list(cart)).alias("carted"),
    )


def cookie_owners(users: DataFrame) -> DataFrame:
    """The smallest person id listed for each cookie."""
    return users.groupBy("cookie_id").agg(F.min("user_id").alias("user_id"))


def store_cookie_owners(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """The owners of all cookies as a stored table.

    Adaptive execution splits a cookie with very many visits over several tasks when the other side of
    the join is a stored table, but not when it is aggregated just below the join.
    """
    return replace_table(cookie_owners(scan_table(spark, data_dir, "site_users")), output_path(spark, table, data_dir))


def finish_visits(rollup: DataFrame, owners: DataFrame) -> DataFrame:
    """Attach the person and render the carted products."""
    names = F.transform("carted", lambda c: c["page_name"])
    out = rollup.join(owners, "cookie_id", "left").withColumn(
        "cart_products", F.when(F.size(names) > 0, F.array_join(names, ", "))
    )
    return out.select(*VISIT_SUMMARY_COLUMNS)


def _visits(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One row per visit; the cookies' owners are stored beside ``table``."""
    ev = unique_events(scan_table(spark, data_dir, "page_events"))
    pages = lookup_table(spark, data_dir, "page_hierarchy")
    return finish_visits(visit_rollup(ev, pages), store_cookie_owners(spark, data_dir, f"{table}_owners"))


def visit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one row per visit: person, start, event counts, purchase flag, carted products."""
    return replace_table(_visits(spark, data_dir, "visit_summary"), output_path(spark, "visit_summary", data_dir))


# --------------------------------------------------------------------------- campaigns


def campaign_days(campaigns: DataFrame) -> DataFrame:
    """The campaign of each day that has one: that with the latest start, then the smallest id."""
    days = campaigns.filter("start_date <= end_date").select(
        F.explode(F.sequence("start_date", "end_date")).alias("day"),
        F.struct(F.col("start_date"), (-F.col("campaign_id")).alias("order"), "campaign_id", "campaign_name").alias("c"),
    )
    best = days.groupBy("day").agg(F.max("c").alias("c"))
    return best.select("day", "c.campaign_id", "c.campaign_name")


def campaign_visit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the visit summary with the campaign that ran on the day each visit started."""
    visits = _visits(spark, data_dir, "campaign_visit_summary").withColumn("day", F.to_date("visit_start"))
    days = campaign_days(lookup_table(spark, data_dir, "campaign_identifier"))
    out = visits.join(days, "day", "left").select(
        *VISIT_SUMMARY_COLUMNS[:4], "campaign_id", "campaign_name", "page_views", "cart_adds",
        "purchase", "impressions", "clicks", "cart_products",
    )
    return replace_table(out, output_path(spark, "campaign_visit_summary", data_dir))


def campaign_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per campaign and promoted product."""
    return product_ranges(scan_table(spark, data_dir, "campaign_identifier"))


def product_ranges(campaigns: DataFrame) -> DataFrame:
    """Expand each campaign's product id range text (``'1-3'``, or a single id) into bridge rows."""
    parts = F.split(F.trim("products"), r"\s*-\s*")
    lo = F.trim(parts[0]).try_cast("int")
    hi = F.coalesce(F.trim(F.try_element_at(parts, F.lit(2))).try_cast("int"), lo)
    ranged = campaigns.select("campaign_id", lo.alias("lo"), hi.alias("hi")).filter(
        F.col("lo").isNotNull() & (F.col("lo") <= F.col("hi"))
    )
    return ranged.select("campaign_id", expand_series(F.col("lo"), F.col("hi")).alias("product_id"))
