"""Declared schemas of the raw tables and scans that apply them.

Every job reads its inputs through :func:`scan_table`, which applies the
declared schema, so Parquet files with a drifted schema fail loudly instead of
changing results, and column pruning / filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Declared schemas of the raw operational tables, as DDL.
RAW_SCHEMAS: dict[str, str] = {
    "page_events": "visit_id string, cookie_id string, page_id int, event_type int, "
    "sequence_number int, event_time timestamp_ntz",
    "site_users": "user_id bigint, cookie_id string, start_date timestamp_ntz",
    "page_hierarchy": "page_id int, page_name string, product_category string, product_id int",
    "campaign_identifier": "campaign_id bigint, products string, campaign_name string, start_date date, end_date date",
    "weekly_sales": "week_date string, region string, platform string, segment string, "
    "customer_type string, transactions int, sales bigint",
    "customer_nodes": "customer_id bigint, region_id int, node_id int, start_date date, end_date date",
    "customer_transactions": "customer_id bigint, txn_date date, txn_type string, txn_amount int",
    "subscriptions": "customer_id bigint, plan_id int, start_date date",
    "pizza_orders": "order_id bigint, customer_id bigint, pizza_id int, exclusions string, "
    "extras string, order_time timestamp_ntz",
    "runner_orders": "order_id bigint, runner_id bigint, pickup_time string, distance string, "
    "duration string, cancellation string",
    "ratings": "rating_id bigint, order_id bigint, rating int",
    "pizza_recipes": "pizza_id int, pizza_name string, toppings string",
    "pizza_toppings": "topping_id int, topping_name string",
    "region": "r_regionkey int, r_name string",
    "nation": "n_nationkey int, n_name string, n_regionkey int",
    "customer": "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string",
    "part": "p_partkey bigint, p_name string, p_brand string, p_type string, p_size int, p_retailprice double",
    "orders": "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
    "o_orderdate timestamp_ntz, o_orderpriority string",
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, "
    "l_quantity double, l_extendedprice double, l_discount double, l_tax double, "
    "l_returnflag string, l_linestatus string, l_shipdate timestamp_ntz",
}


def table_path(data_dir: str, name: str) -> str:
    """Location of a table: ``<dir>/<name>.parquet`` (a file or a folder of files)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(RAW_SCHEMAS[name])


def scan_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a whole table under its declared schema (columnar Parquet scan)."""
    reader = spark.read
    if name in RAW_SCHEMAS:
        reader = reader.schema(schema_of(name))
    return reader.parquet(table_path(data_dir, name))


# Fixed lookups: small catalogues that do not grow with the data.
FIXED_LOOKUPS = ("page_hierarchy", "pizza_recipes", "pizza_toppings")
LOOKUP_MAX_ROWS = 10_000


def lookup_table(spark: SparkSession, data_dir: str, name: str, max_rows: int = LOOKUP_MAX_ROWS) -> DataFrame:
    """A lookup table marked for broadcast once a check shows it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows.  A larger table comes back unmarked, and the
    optimizer chooses the join from its measured size.  Joining a large table to a lookup of a few
    keys by a shuffle would send each key's rows to one task, which the broadcast avoids.
    """
    df = scan_table(spark, data_dir, name)
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def typed_load(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Coerce text-typed rows to a declared schema; values that do not convert become NULL."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return df.select(
        *[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields]
    )
