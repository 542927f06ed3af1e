"""People behind user accounts: accounts that share cookies, directly or through others, are one person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.operators.components import connected_components
from casebook.session import output_path
from casebook.sources import replace_table, scan_table
from casebook.sources.scratch import scratch_tables


def resolve_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the person of every account, with the person's accounts and cookies counted.

    Each cookie links its accounts to the smallest of them, so a cookie with n accounts makes n links, not n squared.
    The person is the smallest account of all that are linked.  All cookies of a person have their smallest account in
    the group, so they are counted over those, without a distinct count.
    """
    with scratch_tables(spark) as scratch:
        listed = scratch.keep(scan_table(spark, data_dir, "site_users").select("user_id", "cookie_id").distinct())
        owners = scratch.keep(listed.groupBy("cookie_id").agg(F.min("user_id").alias("owner")))
        links = listed.join(owners, "cookie_id").select(F.col("user_id").alias("a"), F.col("owner").alias("b"))
        groups = connected_components(links, scratch)
        person = F.coalesce("component", "user_id").alias("person_id")
        cookies = owners.groupBy(F.col("owner").alias("user_id")).agg(F.count("*").alias("cookies"))
        accounts = listed.select("user_id").distinct().join(cookies, "user_id", "left")
        accounts = scratch.keep(accounts.join(groups, F.col("user_id") == F.col("node"), "left").select("user_id", person, "cookies"))
        people = accounts.groupBy("person_id").agg(F.count("*").alias("accounts"), F.sum("cookies").alias("cookies"))
        out = accounts.drop("cookies").join(scratch.keep(people), "person_id")
        return replace_table(out.select("user_id", "person_id", "accounts", "cookies"), output_path(spark, "people", data_dir))
