"""What visits lead to: products bought together, what campaigns change, and where visitors drop out.

Events are first summed per visit and page, so that a visit holds no more rows than the site has pages, however many
events it has.  Only those sums meet other tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casebook.functions import half_up_ratio
from casebook.operators.relational import expand_series
from casebook.plans.clickstream import AD_CLICK, AD_IMPRESSION, ADD_TO_CART, PAGE_VIEW, PURCHASE, cookie_owners, distinct_events
from casebook.session import output_path
from casebook.sources import lookup_table, replace_table, scan_table

EXPOSURES = ("click", "impression", "none")


def _product_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookup_table(spark, data_dir, "page_hierarchy").filter("product_id is not null").select("page_id", "product_id")


def basket_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every two products that share a basket: baskets with both, support, confidence and lift.

    A basket is the set of products put in the cart in a visit with a purchase.  Each basket yields its pairs of
    distinct products, which are summed before they are shuffled.  The pair of a product with itself counts the baskets
    that hold it, and the pair without products counts all baskets.
    """
    events = scan_table(spark, data_dir, "page_events").filter(F.col("event_type").isin(ADD_TO_CART, PURCHASE))
    carted = F.when(F.col("event_type") == ADD_TO_CART, F.col("product_id"))
    baskets = (
        events.select("visit_id", "page_id", "event_type")
        .join(_product_pages(spark, data_dir), "page_id", "left")
        .groupBy("visit_id")
        .agg(F.collect_set(carted).alias("products"), F.max(F.col("event_type") == PURCHASE).alias("bought"))
        .filter("bought and size(products) > 0")
    )
    pairs = baskets.select(F.explode(F.array_append("products", F.lit(None))).alias("product_id"), "products")
    pairs = pairs.select("product_id", F.explode(F.when(F.col("product_id").isNotNull(), F.col("products")).otherwise(F.array(F.lit(None).cast("int")))).alias("other_product_id"))
    counts = pairs.groupBy("product_id", "other_product_id").agg(F.count("*").alias("baskets"))
    counts = replace_table(counts, output_path(spark, "basket_pairs", data_dir))
    total = counts.filter("product_id is null").first()
    total = F.lit(float(total.baskets) if total else None)
    single = counts.filter("product_id = other_product_id")
    one = single.select("product_id", F.col("baskets").alias("with_one"))
    other = single.select("other_product_id", F.col("baskets").alias("with_other"))
    both = counts.filter("product_id <> other_product_id").join(one, "product_id").join(other, "other_product_id")
    confidence = F.col("baskets") / F.col("with_one")
    return both.select(
        "product_id", "other_product_id", "baskets", (F.col("baskets") / total).alias("support"),
        confidence.alias("confidence"), (confidence / (F.col("with_other") / total)).alias("lift"),
    )


def _visits_with_pages(events: DataFrame, pages: DataFrame) -> DataFrame:
    """Per visit: its first day, its strongest contact with ads, whether it bought, and its views and adds per product."""

    def count(code: int):
        return F.count_if(F.col("event_type") == code)

    per_page = events.groupBy("visit_id", "page_id").agg(
        F.min("event_time").alias("first"), count(PAGE_VIEW).alias("views"), count(ADD_TO_CART).alias("adds"),
        count(PURCHASE).alias("purchases"), count(AD_IMPRESSION).alias("impressions"), count(AD_CLICK).alias("clicks"),
    )
    touched = F.when(F.col("product_id").isNotNull() & (F.col("views") + F.col("adds") > 0), F.struct("product_id", "views", "adds"))
    exposure = F.when(F.sum("clicks") > 0, EXPOSURES[0]).when(F.sum("impressions") > 0, EXPOSURES[1]).otherwise(EXPOSURES[2])
    return per_page.join(pages, "page_id", "left").groupBy("visit_id").agg(
        F.to_date(F.min("first")).alias("day"), exposure.alias("exposure"),
        (F.sum("purchases") > 0).alias("bought"), F.collect_list(touched).alias("products"),
    )


def campaign_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per campaign and contact with ads: visits, purchases, and views and cart adds of the promoted products.

    A visit belongs to every campaign that ran on the day it started.  Page events are read once; visits meet the
    campaigns by day, and only groups of a campaign and an exposure are left after that.
    """
    ends = F.split(F.trim("products"), r"\s*-\s*")
    low = ends[0].try_cast("int")
    high = F.coalesce(F.try_element_at(ends, F.lit(2)).try_cast("int"), low)
    campaigns = lookup_table(spark, data_dir, "campaign_identifier").select(
        "campaign_id", "campaign_name", "start_date", "end_date", low.alias("low"), high.alias("high")
    )
    days = campaigns.select("campaign_id", "low", "high", expand_series(F.col("start_date"), F.col("end_date")).alias("day"))
    visits = _visits_with_pages(distinct_events(spark, data_dir), _product_pages(spark, data_dir)).join(days, "day")

    def promoted(measure: str):
        chosen = F.filter("products", lambda p: p["product_id"].between(F.col("low"), F.col("high")))
        return F.aggregate(chosen, F.lit(0).cast("bigint"), lambda total, p: total + p[measure])

    visits = visits.select("campaign_id", "exposure", "bought", promoted("views").alias("views"), promoted("adds").alias("adds"))
    sums = visits.groupBy("campaign_id", "exposure").agg(
        F.count("*").alias("visits"), F.count_if("bought").alias("purchase_visits"), F.sum("views").alias("promoted_views"),
        F.sum("adds").alias("promoted_adds"), F.sum(F.when(F.col("bought"), F.col("adds"))).alias("promoted_purchased"),
    )
    every = campaigns.select("campaign_id", "campaign_name", F.explode(F.array(*map(F.lit, EXPOSURES))).alias("exposure"))

    def shown(measure: str):
        return F.coalesce(measure, F.lit(0)).cast("bigint").alias(measure)

    return every.join(sums, ["campaign_id", "exposure"], "left").select(
        "campaign_id", "campaign_name", "exposure", shown("visits"), shown("purchase_visits"),
        half_up_ratio(F.col("purchase_visits") * 100, "visits", 2, 10).alias("purchase_pct"),
        shown("promoted_views"), shown("promoted_adds"), shown("promoted_purchased"),
    )


def ordered_product_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, visits that viewed it, then put it in the cart, and then purchased, in that order.

    A cart add counts after the visit's first view of the product, and leads to a purchase if the visit's last purchase
    comes after it.  So each add is compared with two numbers of its visit and product, and no visit's events are
    sorted or collected.  The two numbers are stored, which lets adaptive execution split a visit with very many adds.
    """
    pages = _product_pages(spark, data_dir)
    events = scan_table(spark, data_dir, "page_events").select("visit_id", "page_id", "event_type", "sequence_number")

    def when(code: int):
        return F.when(F.col("event_type") == code, F.col("sequence_number"))

    # Purchases count on any page: those without a product have a row of their own per visit.
    bounds = events.filter(F.col("event_type").isin(PAGE_VIEW, PURCHASE)).join(pages, "page_id", "left")
    bounds = bounds.groupBy("visit_id", "product_id").agg(F.min(when(PAGE_VIEW)).alias("first_view"), F.max(when(PURCHASE)).alias("bought"))
    last = F.max("bought").over(Window.partitionBy("visit_id")).alias("last_purchase")
    bounds = bounds.select("visit_id", "product_id", "first_view", last).filter("product_id is not null and first_view is not null")
    bounds = replace_table(bounds, output_path(spark, "product_views", data_dir))
    adds = events.filter(F.col("event_type") == ADD_TO_CART).join(pages, "page_id").select("visit_id", "product_id", "sequence_number")
    after = adds.join(bounds, ["visit_id", "product_id"]).filter("sequence_number > first_view")
    carted = after.groupBy("visit_id", "product_id").agg(F.max(F.coalesce(F.col("last_purchase") > F.col("sequence_number"), F.lit(False))).alias("bought"))
    viewed = bounds.groupBy("product_id").agg(F.count("*").alias("viewed"))
    carted = carted.groupBy("product_id").agg(F.count("*").alias("carted"), F.count_if("bought").alias("purchased"))
    products = pages.select("product_id").distinct().join(viewed, "product_id", "left").join(carted, "product_id", "left")
    return products.select("product_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("viewed", "carted", "purchased")])


def cart_reminders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that known visitors left in the cart at their latest visit that carted them, with the time of that visit.

    A visit with a purchase buys all that it carted.  Of visits at the same time, one with a purchase wins.
    """
    pages = lookup_table(spark, data_dir, "page_hierarchy").filter("product_id is not null")
    events = scan_table(spark, data_dir, "page_events")
    carted = F.when(F.col("event_type") == ADD_TO_CART, F.col("product_id"))
    visits = (
        events.join(pages.select("page_id", "product_id"), "page_id", "left")
        .groupBy("visit_id")
        .agg(
            F.min("cookie_id").alias("cookie_id"), F.min("event_time").alias("at"),
            F.max(F.col("event_type") == PURCHASE).alias("bought"), F.collect_set(carted).alias("products"),
        )
        .filter("at is not null and size(products) > 0")
    )
    owners = replace_table(cookie_owners(scan_table(spark, data_dir, "site_users")), output_path(spark, "cart_reminders_owners", data_dir))
    left = visits.join(owners, "cookie_id").select("user_id", F.explode("products").alias("product_id"), F.struct("at", "bought").alias("visit"))
    latest = left.groupBy("user_id", "product_id").agg(F.max("visit").alias("visit")).filter("not visit.bought")
    names = pages.groupBy("product_id").agg(F.min("page_name").alias("product_name"))
    return latest.join(names, "product_id").select(
        "user_id", "product_id", "product_name", F.col("visit.at").alias("last_carted")
    )
