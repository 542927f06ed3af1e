"""Recipes (a bill of materials): components of products and items, topping popularity and usage.

``pizza_recipes`` lists each product's topping ids as text, ``pizza_toppings``
names the ids, and every ``pizza_orders`` row is an item whose exclusions and
extras are id lists.  Lists become ``array<int>`` columns, so per-item work is
array functions inside one projection; ids meet names through joins with the
small topping table, which the optimizer broadcasts by size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.functions import id_list
from casebook.operators.relational import ordered_string_agg, surrogate_key
from casebook.plans.delivery import delivered_items
from casebook.session import output_path
from casebook.sources import lookup_table, replace_table, scan_table

# Separator of names inside a component list or label.
NAME_SEP = ", "
# Prefix of a recipe component that is also added as an extra.
DOUBLE_PREFIX = "2X "


def topping_names(toppings: DataFrame) -> DataFrame:
    """``topping_id`` and its trimmed name, case kept."""
    return toppings.select("topping_id", F.trim("topping_name").alias("topping_name"))


def recipe_lists(recipes: DataFrame) -> DataFrame:
    """``pizza_id``, ``pizza_name`` and the recipe as ``array<int>``."""
    return recipes.select("pizza_id", "pizza_name", id_list("toppings").alias("recipe"))


def numbered_items(pizza_orders: DataFrame) -> DataFrame:
    """Every item with its id lists as arrays and ``item_no`` from 1 within its order.

    Items are ordered by pizza id, exclusions, extras (element by element),
    customer and order time; identical items take consecutive numbers.
    """
    items = pizza_orders.select(
        "order_id",
        "customer_id",
        "pizza_id",
        id_list("exclusions").alias("exclusions"),
        id_list("extras").alias("extras"),
        "order_time",
    )
    numbered = surrogate_key(
        items, ["order_id"], ["pizza_id", "exclusions", "extras", "customer_id", "order_time"], "item_no"
    )
    return numbered.select(
        "order_id", "item_no", "customer_id", "pizza_id", "exclusions", "extras", "order_time"
    )


def _sorted_names(entries):
    """Sort an array of (name, text) structs by lower-case name, then name; keep the texts."""
    keyed = F.transform(entries, lambda e: F.struct(F.lower(e["name"]).alias("k"), e["name"].alias("n"), e["text"].alias("t")))
    return F.transform(F.array_sort(keyed), lambda e: e["t"])


# --------------------------------------------------------------------------- jobs


def clean_pizza_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the item table keyed by order and item number, lists as integer arrays."""
    po = scan_table(spark, data_dir, "pizza_orders")
    items = numbered_items(po)
    return replace_table(items.sortWithinPartitions("order_id", "item_no"), output_path(spark, "items", data_dir))


def standard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct component names of each product's recipe as one string."""
    recipes = recipe_lists(lookup_table(spark, data_dir, "pizza_recipes"))
    names = topping_names(lookup_table(spark, data_dir, "pizza_toppings"))
    exploded = recipes.select("pizza_id", F.explode("recipe").alias("topping_id"))
    joined = exploded.join(names, "topping_id").groupBy("pizza_id").agg(
        ordered_string_agg(
            F.col("topping_name"), [F.lower("topping_name"), F.col("topping_name")], NAME_SEP, distinct=True
        ).alias("components")
    )
    return recipes.select("pizza_id", "pizza_name").join(joined, "pizza_id", "left")


def _popular(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    po = scan_table(spark, data_dir, "pizza_orders")
    names = topping_names(lookup_table(spark, data_dir, "pizza_toppings"))
    counts = po.select(F.explode(id_list(column)).alias("topping_id")).groupBy("topping_id").agg(
        F.count(F.lit(1)).alias("times")
    )
    return counts.join(names, "topping_id", "left").select("topping_id", "topping_name", "times")


def popular_extras(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each topping was added as an extra, over all items."""
    return _popular(spark, data_dir, "extras")


def popular_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each topping was removed, over all items."""
    return _popular(spark, data_dir, "exclusions")


def item_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """A readable label per item: product, then ``' - EXTRA '`` and ``' - EXCLUSIONS '`` lists.

    Names keep list order; ids without a name are skipped.  The label is NULL
    when the product has no recipe row.
    """
    items = numbered_items(scan_table(spark, data_dir, "pizza_orders"))
    recipes = lookup_table(spark, data_dir, "pizza_recipes").select("pizza_id", "pizza_name")
    names = topping_names(lookup_table(spark, data_dir, "pizza_toppings"))
    entries = F.concat(
        F.transform("extras", lambda x, i: F.struct(F.lit(0).alias("kind"), i.alias("pos"), x.alias("topping_id"))),
        F.transform("exclusions", lambda x, i: F.struct(F.lit(1).alias("kind"), i.alias("pos"), x.alias("topping_id"))),
    )
    exploded = items.select("order_id", "item_no", "pizza_id", F.explode_outer(entries).alias("e")).select(
        "order_id", "item_no", "pizza_id", "e.kind", "e.pos", "e.topping_id"
    )
    named = exploded.join(names, "topping_id", "left")
    # The window above hash-partitions by order_id, which this grouping reuses.
    grouped = named.groupBy("order_id", "item_no", "pizza_id").agg(
        F.array_sort(
            F.collect_list(
                F.when(F.col("topping_name").isNotNull(), F.struct("kind", "pos", "topping_name"))
            )
        ).alias("entries")
    )

    def part(kind: int, title: str):
        names_of = F.transform(F.filter("entries", lambda e: e["kind"] == kind), lambda e: e["topping_name"])
        return F.when(F.size(names_of) > 0, F.concat(F.lit(title), F.array_join(names_of, NAME_SEP))).otherwise(
            F.lit("")
        )

    labelled = grouped.join(recipes, "pizza_id", "left")
    label = F.concat(F.col("pizza_name"), part(0, " - EXTRA "), part(1, " - EXCLUSIONS "))
    return labelled.select("order_id", "item_no", label.alias("label"))


def item_components(spark: SparkSession, data_dir: str, off_recipe: bool = False) -> DataFrame:
    """Each item's components: recipe minus exclusions, sorted, ``'2X '`` on those also added.

    An exclusion wins over an extra.  With ``off_recipe`` extras outside the
    recipe (and not excluded) are listed too.
    """
    items = numbered_items(scan_table(spark, data_dir, "pizza_orders"))
    recipes = recipe_lists(lookup_table(spark, data_dir, "pizza_recipes"))
    names = topping_names(lookup_table(spark, data_dir, "pizza_toppings"))
    with_recipe = items.join(recipes, "pizza_id", "left").withColumn(
        "recipe", F.coalesce("recipe", F.array().cast("array<int>"))
    )
    kept = F.array_distinct(F.filter("recipe", lambda x: ~F.array_contains("exclusions", x)))
    if off_recipe:
        outside = F.array_distinct(
            F.filter("extras", lambda x: ~F.array_contains("recipe", x) & ~F.array_contains("exclusions", x))
        )
        kept = F.concat(kept, outside)
    exploded = with_recipe.select(
        "order_id", "item_no", "pizza_name", "extras", F.explode_outer(kept).alias("topping_id")
    )
    named = exploded.join(names, "topping_id", "left").select(
        "order_id",
        "item_no",
        "pizza_name",
        F.when(
            F.col("topping_name").isNotNull(),
            F.struct(
                F.col("topping_name").alias("name"),
                F.concat(
                    F.when(F.array_contains("extras", F.col("topping_id")), F.lit(DOUBLE_PREFIX)).otherwise(F.lit("")),
                    F.col("topping_name"),
                ).alias("text"),
            ),
        ).alias("entry"),
    )
    grouped = named.groupBy("order_id", "item_no", "pizza_name").agg(F.collect_list("entry").alias("entries"))
    return grouped.select(
        "order_id", "item_no", "pizza_name", F.array_join(_sorted_names(F.col("entries")), NAME_SEP).alias("components")
    )


def component_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units of each topping used by delivered items: kept recipe toppings plus every extra."""
    po = scan_table(spark, data_dir, "pizza_orders")
    ro = scan_table(spark, data_dir, "runner_orders")
    recipes = recipe_lists(lookup_table(spark, data_dir, "pizza_recipes")).select("pizza_id", "recipe")
    names = topping_names(lookup_table(spark, data_dir, "pizza_toppings"))
    items = delivered_items(po, ro).select(
        "pizza_id", id_list("exclusions").alias("exclusions"), id_list("extras").alias("extras")
    )
    with_recipe = items.join(recipes, "pizza_id", "left").withColumn(
        "recipe", F.coalesce("recipe", F.array().cast("array<int>"))
    )
    used = F.concat(
        F.array_distinct(F.filter("recipe", lambda x: ~F.array_contains("exclusions", x))), F.col("extras")
    )
    units = with_recipe.select(F.explode(used).alias("topping_id")).groupBy("topping_id").agg(
        F.count(F.lit(1)).alias("units")
    )
    return units.join(names, "topping_id", "left").select("topping_id", "topping_name", "units")


def append_recipe(spark: SparkSession, data_dir: str, name: str = "Supreme") -> DataFrame:
    """Add a product whose recipe holds every topping; writes and returns the extended recipe table."""
    recipes = scan_table(spark, data_dir, "pizza_recipes")
    toppings = scan_table(spark, data_dir, "pizza_toppings")
    both = recipes.select("pizza_id", F.lit(None).cast("int").alias("topping_id")).unionByName(
        toppings.select(F.lit(None).cast("int").alias("pizza_id"), "topping_id")
    )
    new_row = both.agg(
        (F.max("pizza_id") + 1).cast("int").alias("pizza_id"),
        F.lit(name).alias("pizza_name"),
        F.array_join(F.array_sort(F.collect_set("topping_id")), NAME_SEP).alias("toppings"),
    )
    extended = recipes.select("pizza_id", "pizza_name", "toppings").unionByName(new_row)
    return replace_table(extended, output_path(spark, "pizza_recipes", data_dir))
