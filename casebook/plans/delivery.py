"""Food delivery: order volumes, courier performance, pricing and the clean delivery table.

Inputs are ``pizza_orders`` (one row per ordered item; identical rows are
separate items) and ``runner_orders`` (one row per dispatched order, every
measure entered as text).  An order is *delivered* when some dispatch row for
it carries a missing-value placeholder as its cancellation.

Every job reads whole tables.  Facts per order are aggregated before they meet
dispatch rows; jobs that count items join them to the distinct delivered
orders.  The fixed recipe and topping lookups are broadcast up to a row limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casebook.functions import (
    clean_text,
    half_up_ratio,
    id_list,
    is_placeholder,
    leading_decimal,
    leading_integer,
    parse_timestamp,
)
from casebook.operators.relational import top_k
from casebook.session import output_path
from casebook.sources import lookup_table, replace_table, scan_table

# Fixed item prices: product 1 costs 12, every other product 10.
PREMIUM_PIZZA_ID = 1
PREMIUM_PRICE = 12
STANDARD_PRICE = 10


# --------------------------------------------------------------------------- shared steps


def clean_trip_rows(runner_orders: DataFrame) -> DataFrame:
    """Typed dispatch rows: one per distinct raw row.

    Placeholders become NULL; ``distance_km`` is the leading decimal of the
    distance text, ``duration_min`` the leading whole number of the duration,
    ``pickup_time`` the parsed timestamp.  Measures of cancelled rows are NULL.
    Applying it to its own output changes nothing.
    """
    rows = runner_orders.select(
        "order_id", "runner_id", "pickup_time", "distance", "duration", "cancellation"
    ).distinct()
    cancellation = F.trim(clean_text(F.col("cancellation").cast("string")))
    cancelled = cancellation.isNotNull()

    def measure(expr):
        return F.when(~cancelled, expr)

    return rows.select(
        F.col("order_id").cast("bigint").alias("order_id"),
        F.col("runner_id").cast("bigint").alias("runner_id"),
        measure(parse_timestamp(clean_text(F.col("pickup_time").cast("string")))).alias("pickup_time"),
        measure(leading_decimal(clean_text(F.col("distance").cast("string")), "decimal(9,2)")).alias(
            "distance_km"
        ),
        measure(leading_integer(clean_text(F.col("duration").cast("string")))).alias("duration_min"),
        cancellation.alias("cancellation"),
    )


def delivered_trip_rows(runner_orders: DataFrame) -> DataFrame:
    """Distinct dispatch rows whose cancellation is a placeholder, typed."""
    trips = clean_trip_rows(runner_orders)
    return trips.filter(F.col("cancellation").isNull())


def delivered_order_ids(runner_orders: DataFrame) -> DataFrame:
    """Distinct ids of delivered orders."""
    return (
        runner_orders.filter(is_placeholder("cancellation")).select("order_id").distinct()
    )


def delivered_items(pizza_orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Items of delivered orders, repeats kept (a semi join, so no item is multiplied)."""
    return pizza_orders.join(delivered_order_ids(runner_orders), "order_id", "left_semi")


def item_price(pizza_id_col="pizza_id"):
    return F.when(F.col(pizza_id_col) == PREMIUM_PIZZA_ID, F.lit(PREMIUM_PRICE)).otherwise(
        F.lit(STANDARD_PRICE)
    )


def _load(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [scan_table(spark, data_dir, n) for n in names]


# --------------------------------------------------------------------------- cleaning


def clean_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed delivery table (replaced on every run) and return it."""
    (ro,) = _load(spark, data_dir, "runner_orders")
    return replace_table(clean_trip_rows(ro), output_path(spark, "deliveries", data_dir))


# --------------------------------------------------------------------------- volumes


def order_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items ordered and distinct orders, cancelled orders included."""
    (po,) = _load(spark, data_dir, "pizza_orders")
    return po.agg(
        F.count(F.lit(1)).alias("items"), F.count_distinct("order_id").alias("orders")
    )


def deliveries_per_courier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct delivered orders per courier.

    One pass: dispatch rows are reduced to one row per (order, courier) with whether any of them is
    uncancelled; an order counts as delivered when any of its rows is, which a window over the
    order's few courier rows tells.
    """
    (ro,) = _load(spark, data_dir, "runner_orders")
    pairs = (
        ro.filter(F.col("order_id").isNotNull())
        .groupBy("order_id", "runner_id")
        .agg(F.max(is_placeholder("cancellation")).alias("_row_delivered"))
    )
    flagged = pairs.withColumn("_delivered", F.max("_row_delivered").over(Window.partitionBy("order_id")))
    return flagged.filter(F.col("_delivered")).groupBy("runner_id").agg(F.count(F.lit(1)).alias("delivered"))


def delivered_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered items per product, named from the recipe table."""
    po, ro, recipes = _load(spark, data_dir, "pizza_orders", "runner_orders", "pizza_recipes")
    counts = delivered_items(po, ro).groupBy("pizza_id").agg(F.count(F.lit(1)).alias("delivered_items"))
    return counts.join(recipes.select("pizza_id", "pizza_name"), "pizza_id", "left").select(
        "pizza_id", "pizza_name", "delivered_items"
    )


def product_mix(spark: SparkSession, data_dir: str, pizza_ids=(1, 2, 3, 4)) -> DataFrame:
    """Per customer one item-count column per product (a fixed-value pivot, zero-filled)."""
    (po,) = _load(spark, data_dir, "pizza_orders")
    return po.groupBy("customer_id").agg(
        *[F.count_if(F.col("pizza_id") == p).cast("bigint").alias(f"pizza_{p}") for p in pizza_ids]
    )


def largest_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered order with the most items; ties go to the smallest order id."""
    po, ro = _load(spark, data_dir, "pizza_orders", "runner_orders")
    per_order = delivered_items(po, ro).groupBy("order_id").agg(F.count(F.lit(1)).alias("items"))
    return top_k(per_order, [F.col("items").desc(), F.col("order_id").asc()], 1)


def _changed(items: DataFrame) -> DataFrame:
    return items.select(
        "customer_id",
        (F.size(id_list("exclusions")) > 0).alias("has_exclusion"),
        (F.size(id_list("extras")) > 0).alias("has_extra"),
    )


def changed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer, delivered items with and without a change."""
    po, ro = _load(spark, data_dir, "pizza_orders", "runner_orders")
    flags = _changed(delivered_items(po, ro))
    changed = F.col("has_exclusion") | F.col("has_extra")
    return flags.groupBy("customer_id").agg(
        F.count_if(changed).cast("bigint").alias("changed"),
        F.count_if(~changed).cast("bigint").alias("unchanged"),
    )


def doubly_changed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered items with both an exclusion and an extra."""
    po, ro = _load(spark, data_dir, "pizza_orders", "runner_orders")
    flags = _changed(delivered_items(po, ro))
    return flags.agg(F.count_if(F.col("has_exclusion") & F.col("has_extra")).cast("bigint").alias("items"))


def volume_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items ordered per hour of day."""
    (po,) = _load(spark, data_dir, "pizza_orders")
    return po.groupBy(F.hour("order_time").alias("hour_of_day")).agg(F.count(F.lit(1)).alias("items"))


def volume_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items (not orders) per full English weekday name."""
    (po,) = _load(spark, data_dir, "pizza_orders")
    return po.groupBy(F.date_format("order_time", "EEEE").alias("weekday")).agg(
        F.count(F.lit(1)).alias("items")
    )


# --------------------------------------------------------------------------- courier experience


def _order_items(po: DataFrame) -> DataFrame:
    """One row per order: item count, earliest and latest order time, first customer."""
    return po.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.min("order_time").alias("first_order_time"),
        F.max("order_time").alias("last_order_time"),
        F.min("customer_id").alias("customer_id"),
    )


def _minutes(start, end):
    """Whole minutes elapsed from ``start`` to ``end`` (truncated)."""
    return F.timestamp_diff("MINUTE", start, end).cast("int")


def pickup_delay(spark: SparkSession, data_dir: str, grain: str = "item") -> DataFrame:
    """Mean whole minutes from order to pickup per courier with delivered orders, 2 decimals.

    Orders without a pickup time are skipped; a courier with no other has a NULL mean.

    ``grain='item'`` weighs each order by its items; ``'order'`` counts each
    delivered order once, timed from its earliest item.
    """
    po, ro = _load(spark, data_dir, "pizza_orders", "runner_orders")
    trips = delivered_trip_rows(ro)
    if grain == "item":
        # Per order and item time: how many items carry it (pre-aggregated before the join).
        timed = po.groupBy("order_id", "order_time").agg(F.count(F.lit(1)).alias("weight"))
    elif grain == "order":
        timed = po.groupBy("order_id").agg(F.min("order_time").alias("order_time")).withColumn(
            "weight", F.lit(1).cast("bigint")
        )
    else:
        raise ValueError(f"grain must be 'item' or 'order', not {grain!r}")
    joined = trips.join(timed, "order_id", "left").withColumn(
        "minutes", _minutes(F.col("order_time"), F.col("pickup_time"))
    )
    agg = joined.groupBy("runner_id").agg(
        F.sum(F.col("minutes").cast("bigint") * F.col("weight")).alias("total"),
        F.sum(F.when(F.col("minutes").isNotNull(), F.col("weight"))).alias("n"),
    )
    return agg.select("runner_id", half_up_ratio("total", "n", 2, 10).alias("avg_minutes"))


def courier_weekly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per courier and order week: delivered orders, mean pickup delay and overall speed.

    The week starts on the Monday on or before the order's earliest item time.  Over the courier's
    delivered dispatch rows of that week: ``delivered_orders`` counts distinct orders;
    ``avg_pickup_minutes`` is the mean of whole minutes from order to pickup over rows with a pickup
    time (2 decimals); ``kmh`` is total distance over total driving time, in km/h (2 decimals), over
    rows with a distance and a positive duration.
    """
    po, ro = _load(spark, data_dir, "pizza_orders", "runner_orders")
    ordered = po.groupBy("order_id").agg(F.min("order_time").alias("order_time")).filter(
        F.col("order_time").isNotNull()
    )
    trips = delivered_trip_rows(ro).join(ordered, "order_id")
    timed = F.col("pickup_time").isNotNull()
    driven = F.col("distance_km").isNotNull() & (F.col("duration_min") > 0)
    agg = trips.groupBy("runner_id", F.to_date(F.date_trunc("week", "order_time")).alias("week_start")).agg(
        F.count_distinct("order_id").alias("delivered_orders"),
        F.sum(F.when(timed, _minutes(F.col("order_time"), F.col("pickup_time")).cast("bigint"))).alias("_minutes"),
        F.count_if(timed).alias("_timed"),
        F.sum(F.when(driven, (F.col("distance_km") * 100).cast("bigint"))).alias("_hundredths"),
        F.sum(F.when(driven, F.col("duration_min").cast("bigint"))).alias("_driven"),
    )
    return agg.select(
        "runner_id",
        "week_start",
        "delivered_orders",
        half_up_ratio("_minutes", "_timed", 2, 10).alias("avg_pickup_minutes"),
        half_up_ratio(F.col("_hundredths") * 60, F.col("_driven") * 100, 2, 10).alias("kmh"),
    )


def prep_time_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preparation minutes by the number of items in a delivered order."""
    po, ro = _load(spark, data_dir, "pizza_orders", "runner_orders")
    trips = (
        delivered_trip_rows(ro)
        .groupBy("order_id")
        .agg(F.max("pickup_time").alias("pickup_time"))
        .filter(F.col("pickup_time").isNotNull())
    )
    orders = _order_items(po).join(trips, "order_id")
    per_order = orders.select(
        F.col("items").alias("item_count"),
        _minutes(F.col("last_order_time"), F.col("pickup_time")).cast("bigint").alias("minutes"),
    )
    agg = per_order.groupBy("item_count").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("minutes").alias("total")
    )
    return agg.select(
        "item_count",
        "orders",
        half_up_ratio("total", "orders", 2, 10).alias("avg_minutes"),
        # Every order in the group has item_count items, so the mean of
        # minutes / item_count is total / (orders x item_count).
        half_up_ratio("total", F.col("orders") * F.col("item_count"), 1, 10).alias("minutes_per_item"),
    )


def customer_distance(spark: SparkSession, data_dir: str, grain: str = "item") -> DataFrame:
    """Mean delivered distance per customer, 2 decimals; ``grain`` as in :func:`pickup_delay`."""
    po, ro = _load(spark, data_dir, "pizza_orders", "runner_orders")
    trips = delivered_trip_rows(ro).select("order_id", "distance_km")
    if grain == "item":
        weights = po.groupBy("order_id", "customer_id").agg(F.count(F.lit(1)).alias("weight"))
    elif grain == "order":
        weights = po.select("order_id", "customer_id").distinct().withColumn("weight", F.lit(1).cast("bigint"))
    else:
        raise ValueError(f"grain must be 'item' or 'order', not {grain!r}")
    joined = weights.join(trips, "order_id")
    hundredths = (F.col("distance_km") * 100).cast("bigint")
    agg = joined.groupBy("customer_id").agg(
        F.sum(hundredths * F.col("weight")).alias("total"),
        F.sum(F.when(F.col("distance_km").isNotNull(), F.col("weight"))).alias("n"),
    )
    return agg.select("customer_id", half_up_ratio("total", F.col("n") * 100, 2, 10).alias("avg_km"))


def duration_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest, shortest and their difference over delivered durations."""
    (ro,) = _load(spark, data_dir, "runner_orders")
    d = delivered_trip_rows(ro).filter(F.col("duration_min").isNotNull())
    return d.agg(
        F.max("duration_min").alias("longest"), F.min("duration_min").alias("shortest")
    ).withColumn("spread", (F.col("longest") - F.col("shortest")).cast("int"))


def _kmh(distance="distance_km", duration="duration_min"):
    """distance x 60 / duration in km/h, exact half-up to 2 decimals; NULL when undefined."""
    num = (F.col(distance) * 100).cast("bigint") * 60
    den = F.col(duration).cast("bigint") * 100
    return half_up_ratio(num, den, 2, 10)


def delivery_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speed of every delivered trip."""
    (ro,) = _load(spark, data_dir, "runner_orders")
    return delivered_trip_rows(ro).select(
        "runner_id", "order_id", "distance_km", "duration_min", _kmh().alias("kmh")
    )


def success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered share of each courier's distinct dispatch rows, whole percent."""
    (ro,) = _load(spark, data_dir, "runner_orders")
    rows = ro.distinct()
    agg = rows.groupBy("runner_id").agg(
        F.count(F.lit(1)).alias("assigned"),
        F.count_if(is_placeholder("cancellation")).cast("bigint").alias("delivered"),
    )
    return agg.select(
        "runner_id",
        "assigned",
        "delivered",
        half_up_ratio(F.col("delivered") * 100, "assigned", 0, 10).cast("int").alias("success_pct"),
    )


# --------------------------------------------------------------------------- pricing


def delivered_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue of delivered items at the fixed prices."""
    po, ro = _load(spark, data_dir, "pizza_orders", "runner_orders")
    return delivered_items(po, ro).agg(
        F.coalesce(F.sum(item_price()), F.lit(0)).cast("bigint").alias("revenue")
    )


def revenue_with_extras(
    spark: SparkSession,
    data_dir: str,
    scope: str = "all",
    fee: int = 1,
    charged: str = "cheese",
) -> DataFrame:
    """Delivered revenue plus ``fee`` per extra whose topping name contains ``charged``.

    ``scope='all'`` charges extras on every item, cancelled orders included;
    ``'delivered'`` only on delivered items.
    """
    if scope not in ("all", "delivered"):
        raise ValueError(f"scope must be 'all' or 'delivered', not {scope!r}")
    po, ro = _load(spark, data_dir, "pizza_orders", "runner_orders")
    toppings = lookup_table(spark, data_dir, "pizza_toppings")
    charged_ids = (
        toppings.filter(F.lower(F.trim("topping_name")).contains(charged.lower()))
        .select(F.col("topping_id").alias("extra_id"))
        .distinct()
        .withColumn("_charged", F.lit(True))
    )
    delivered = delivered_order_ids(ro).withColumn("_delivered", F.lit(True))
    # One pass over the items: each item becomes one row per extra (or one row without extras); the
    # price counts on the item's first row only, the fee on every charged extra.
    rows = po.join(delivered, "order_id", "left").select(
        item_price().alias("price"),
        F.col("_delivered").isNotNull().alias("delivered"),
        F.posexplode_outer(id_list("extras")).alias("pos", "extra_id"),
    )
    # The topping lookup is marked for broadcast up to its row limit, which keeps the few extra ids (and
    # the NULL id of items without extras) from concentrating rows in a shuffle.
    tagged = rows.join(charged_ids, "extra_id", "left")
    first_row = F.col("pos").isNull() | (F.col("pos") == 0)
    fee_due = F.col("_charged").isNotNull() & (F.lit(scope == "all") | F.col("delivered"))
    totals = tagged.agg(
        F.coalesce(F.sum(F.when(F.col("delivered") & first_row, F.col("price"))), F.lit(0)).cast("bigint").alias("item_revenue"),
        F.coalesce(F.sum(F.when(fee_due, F.lit(fee))), F.lit(0)).cast("bigint").alias("extras_fee"),
    )
    return totals.withColumn("total", F.col("item_revenue") + F.col("extras_fee"))


def delivery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per rating of a delivered order with times, delay, duration, speed and items."""
    po, ro, ratings = _load(spark, data_dir, "pizza_orders", "runner_orders", "ratings")
    # One dispatch row per delivered order: the earliest pickup, then lowest courier id.
    trips = (
        delivered_trip_rows(ro)
        .groupBy("order_id")
        .agg(
            F.min(
                F.struct(
                    F.col("pickup_time").isNull().alias("_no_pickup"),
                    "pickup_time",
                    "runner_id",
                    "duration_min",
                    "distance_km",
                )
            ).alias("t")
        )
        .select("order_id", "t.runner_id", "t.pickup_time", "t.duration_min", "t.distance_km")
    )
    items = _order_items(po)
    rated = ratings.join(trips, "order_id").join(items, "order_id", "left")
    return rated.select(
        "rating_id",
        "order_id",
        "customer_id",
        "runner_id",
        "rating",
        F.col("first_order_time").alias("order_time"),
        "pickup_time",
        _minutes(F.col("first_order_time"), F.col("pickup_time")).alias("delay_min"),
        "duration_min",
        _kmh().alias("kmh"),
        F.coalesce(F.col("items"), F.lit(0)).cast("bigint").alias("items"),
    )


def net_margin(spark: SparkSession, data_dir: str, per_km: str = "0.30") -> DataFrame:
    """Delivered revenue, courier pay per kilometre (once per order) and the margin."""
    po, ro = _load(spark, data_dir, "pizza_orders", "runner_orders")
    trips = delivered_trip_rows(ro).groupBy("order_id").agg(F.max("distance_km").alias("distance_km"))
    items = delivered_items(po, ro).groupBy("order_id").agg(F.sum(item_price()).alias("revenue"))
    # Full outer join of two per-order aggregates: revenue of items, distance of trips.
    per_order = items.join(trips, "order_id", "full")
    rate = F.lit(per_km).cast("decimal(10,4)")
    agg = per_order.agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(18,2)").alias("revenue"),
        F.round(F.coalesce(F.sum(F.coalesce("distance_km", F.lit(0))), F.lit(0)) * rate, 2)
        .cast("decimal(18,2)")
        .alias("courier_pay"),
    )
    return agg.withColumn("margin", (F.col("revenue") - F.col("courier_pay")).cast("decimal(18,2)"))


# --------------------------------------------------------------------------- courier sign-ups


def signups_by_week(couriers: DataFrame, anchor: str) -> DataFrame:
    """Courier sign-ups per 7-day period from ``anchor``, periods numbered from 1.

    ``couriers`` has ``runner_id`` and ``registration_date``.
    """
    start = F.to_date(F.lit(anchor))
    week_no = (F.floor(F.datediff(F.col("registration_date"), start) / 7) + 1).cast("int")
    return (
        couriers.select("runner_id", week_no.alias("week_no"))
        .groupBy("week_no")
        .agg(F.count_distinct("runner_id").alias("signups"))
        .select(
            "week_no",
            F.date_add(start, (F.col("week_no") - 1) * 7).alias("week_start"),
            "signups",
        )
    )


def couriers_needed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clock hour with trips: couriers on a trip at any moment, and the most on a trip at one moment.

    Trips are cut at the full hours.  Within an hour, a courier's overlapping trips become one; then the starts and
    ends per second are summed up in order.  A window so holds the seconds of one hour at most, not all trips of a
    busy courier.
    """
    hour = 3600
    epoch = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
    (ro,) = _load(spark, data_dir, "runner_orders")
    trips = delivered_trip_rows(ro).filter("pickup_time is not null and duration_min > 0")
    start = F.expr(f"timestampdiff(SECOND, {epoch}, pickup_time)")
    trips = trips.select("runner_id", start.alias("start"), (start + F.col("duration_min").cast("bigint") * 60).alias("end"))
    first, last = F.floor(F.col("start") / hour), F.floor((F.col("end") - 1) / hour)
    pieces = trips.select("*", F.explode(F.sequence(first, last)).alias("h")).groupBy(
        "h", "runner_id", F.greatest("start", F.col("h") * hour).alias("start")
    ).agg(F.max(F.least("end", (F.col("h") + 1) * hour)).alias("end"))
    of_courier = Window.partitionBy("h", "runner_id").orderBy("start")
    reached = F.max("end").over(of_courier.rowsBetween(Window.unboundedPreceding, -1))
    pieces = pieces.withColumn("reached", reached)
    # A piece adds only what lies behind the courier's earlier pieces of the hour.
    added = pieces.filter("reached is null or end > reached").select(
        "h", F.greatest("start", F.coalesce("reached", "start")).alias("start"), "end", F.col("reached").isNull().cast("int").alias("courier")
    )
    changes = added.select(
        "h",
        F.inline(F.array(
            F.struct(F.col("start").alias("at"), F.lit(1).alias("change"), "courier"),
            F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("courier")),
        )),
    ).groupBy("h", "at").agg(F.sum("change").alias("change"), F.sum("courier").alias("courier"))
    out = changes.withColumn("riding", F.sum("change").over(Window.partitionBy("h").orderBy("at")))
    return out.groupBy("h").agg(F.sum("courier").alias("couriers"), F.max("riding").alias("peak_couriers")).select(
        F.expr(f"timestampadd(HOUR, h, {epoch})").alias("hour_start"), "couriers", "peak_couriers"
    )


# --------------------------------------------------------------------------- ratings audit


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of ratings rows breaking each declared rule; every rule always present.

    The four order-keyed rules come from one aggregate per order id (joined once to the known
    orders); the primary-key rule needs one aggregate per rating id.  No rule rescans the ratings.
    """
    ratings, ro = _load(spark, data_dir, "ratings", "runner_orders")
    per_order = ratings.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("order_id").isNull() | F.col("rating").isNull()).alias("nulls"),
        F.count_if(~F.col("rating").between(1, 5)).alias("out_of_range"),
    )
    known = ro.select("order_id").distinct().withColumn("_known", F.lit(True))
    by_order = per_order.join(known, "order_id", "left").agg(
        F.sum("nulls").alias("not_null"),
        F.sum("out_of_range").alias("range"),
        F.sum(F.when(F.col("_known").isNull(), F.col("n"))).alias("foreign_key"),
        F.sum(F.when(F.col("order_id").isNotNull() & (F.col("n") > 1), F.col("n"))).alias("one_per_order"),
    )
    per_id = ratings.groupBy("rating_id").agg(F.count(F.lit(1)).alias("n"))
    by_id = per_id.agg(F.sum(F.when(F.col("rating_id").isNull() | (F.col("n") > 1), F.col("n"))).alias("primary_key"))

    def rules(df: DataFrame, names) -> DataFrame:
        return df.select(
            F.inline(F.array(*[F.struct(F.lit(n).alias("rule"), F.col(n).alias("violations")) for n in names]))
        )

    out = rules(by_id, ["primary_key"]).unionByName(rules(by_order, ["not_null", "range", "foreign_key", "one_per_order"]))
    return out.select("rule", F.coalesce(F.col("violations"), F.lit(0)).cast("bigint").alias("violations"))


def prune_orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings whose order exists, as a cascading delete would leave them; replaces the ratings copy."""
    ratings, ro = _load(spark, data_dir, "ratings", "runner_orders")
    kept = ratings.join(ro.select("order_id"), "order_id", "left_semi").select("rating_id", "order_id", "rating")
    return replace_table(kept, output_path(spark, "ratings", data_dir))
