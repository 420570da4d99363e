"""Find people who may be recorded twice, under different customer ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.codes import UNKNOWN
from tessera.operators.similar_text import similar_texts
from tessera.plans.gold import customer_rows
from tessera.plans.silver import read_silver


def possible_duplicate_customers(customers: DataFrame, most: int = 2) -> DataFrame:
    """Pairs of customer dimension rows with the same birth date and names at most ``most``
    edits apart, letter case aside.

    Distinct names are compared, each once for a birth date; customers are then joined to
    the names, so people of one name cost no comparisons."""
    known = customers.where("birth_date is not null").where(
        (F.col("first_name") != UNKNOWN) & (F.col("last_name") != UNKNOWN)
    )
    name = F.lower(F.concat_ws(" ", "first_name", "last_name"))
    people = known.select("customer_id", "birth_date", name.alias("name")).distinct()
    names = people.select("birth_date", "name").distinct()
    close = similar_texts(names, "birth_date", "name", most)
    same = names.select("birth_date", F.col("name").alias("text_a"), F.col("name").alias("text_b"), F.lit(0).alias("distance"))
    one = people.select("birth_date", F.col("customer_id").alias("_one"), F.col("name").alias("text_a"))
    two = people.select("birth_date", F.col("customer_id").alias("_two"), F.col("name").alias("text_b"))
    pairs = close.union(same).join(one, ["birth_date", "text_a"]).join(two, ["birth_date", "text_b"])
    pairs = pairs.where("_one != _two and (text_a != text_b or _one < _two)")
    first = F.col("_one") < F.col("_two")
    return pairs.groupBy(
        F.least("_one", "_two").alias("customer_a"), F.greatest("_one", "_two").alias("customer_b"),
        F.when(first, F.col("text_a")).otherwise(F.col("text_b")).alias("name_a"),
        F.when(first, F.col("text_b")).otherwise(F.col("text_a")).alias("name_b"), "distance",
    ).agg(F.min("birth_date").alias("birth_date")).select(
        "customer_a", "customer_b", "birth_date", "name_a", "name_b", "distance"
    )


def possible_duplicate_customers_job(spark: SparkSession, folder: str) -> DataFrame:
    """People who may be recorded twice under different customer ids: same birth date,
    nearly the same name."""
    return possible_duplicate_customers(customer_rows(read_silver(spark, folder)))
