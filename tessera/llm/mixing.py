"""Mix the sources of a corpus to target weights by capped water-filling.

Every source asks for its weighted share of the mix. A source that would be repeated
more than ``epochs`` times stops there, and the excess is shared by weight among the
others until no source is above its cap. A source is then repeated whole as often as
its target allows; the rest of the target comes from its documents in a seeded random
order, the last of them in part.

Sizes are counts of words (runs without ASCII white space); a null text has size 0. A
null source is a source of its own and sorts last. Equal inputs give equal mixes under
any partitioning. Rows with the same id and source stand at the same place of the
order, so they are taken alike. Empty documents take no words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.tables import read, written

WEIGHTS = (5.0, 2.0, 1.0)
#: The seeded order of a source is cut in this many ranges; only one is ever sorted.
RANGES = 1024


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...], volume: float, epochs: float
) -> DataFrame:
    """Give each row of (source, source_size) its target number of words.

    Weights repeat over the sources in code-point order; the targets add up to
    ``volume`` times all words, or to ``epochs`` times if that is less.
    """
    everything = Window.partitionBy(F.lit(0))
    place = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    cap = F.col("source_size") * F.lit(float(epochs))
    by_fill = everything.orderBy("fills_at", F.col("source").asc_nulls_last())
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    total = F.sum("source_size").over(everything) * F.lit(float(volume))
    level = (total - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    return (
        sizes.withColumn("weight", weight)
        .withColumn("cap", cap)
        .withColumn("fills_at", F.col("cap") / F.col("weight"))
        .withColumn("level", level)
        .withColumn(
            "level",
            F.min(F.when(F.col("level") <= F.col("fills_at"), F.struct("fills_at", "level")))
            .over(everything)["level"],
        )
        .withColumn("target", F.least("cap", F.col("level") * F.col("weight")))
        .select("source", "source_size", "target")
    )


def plan_mix(
    documents: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    volume: float = 1.5,
    epochs: float = 2.0,
    seed: int = 17,
) -> DataFrame:
    """One row per source: its size, target, whole repetitions and where it is cut.

    ``documents`` has doc_id, source and size. In the seeded order, documents before
    ``cut_at`` are taken once more, and ``cut_words`` words of the one at ``cut_at``.
    """
    placed = documents.select("source", "size", _place(seed).alias("place"))
    placed = placed.withColumn("range", F.shiftrightunsigned("place", 54))
    ranges = placed.groupBy("source", "range").agg(F.sum("size").alias("size"))
    sizes = ranges.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = source_targets(sizes, weights, volume, epochs)
    repeats = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0)
    plan = plan.withColumn("whole", F.floor(repeats))
    plan = plan.withColumn("rest", F.round(F.col("target") - F.col("whole") * F.col("source_size")))
    plan = written(plan, "mix-targets")

    in_order = Window.partitionBy("source").orderBy("range")
    ranges = ranges.withColumn("before", F.sum("size").over(in_order) - F.col("size"))
    reached = (F.col("before") < F.col("rest")) & (F.col("before") + F.col("size") >= F.col("rest"))
    keys = plan.select(F.col("source").alias("of"), "rest")
    last = ranges.join(keys, F.col("source").eqNullSafe(F.col("of"))).where(reached)
    last = written(last.select("of", F.col("range").alias("last"), "before", "rest"), "mix-ranges")
    same = F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("last"))
    inside = Window.partitionBy("source").orderBy("place")
    cuts = (
        placed.join(last, same)
        .groupBy("source", "place", "before", "rest")
        .agg(F.sum("size").alias("size"))
        .withColumn("before", F.col("before") + F.sum("size").over(inside) - F.col("size"))
        .where(reached)
        .select(
            F.col("source").alias("of"),
            F.col("place").alias("cut_at"),
            (F.col("rest") - F.col("before")).cast("long").alias("cut_words"),
        )
    )
    plan = plan.join(cuts, F.col("source").eqNullSafe(F.col("of")), "left").drop("of", "rest")
    return written(plan, "mix-plan")


def _place(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col("doc_id"))


def take(sized: DataFrame, plan: DataFrame, seed: int = 17) -> DataFrame:
    """Add source_size, target and taken (words, repeats counted) to sized documents."""
    plan = plan.withColumnRenamed("source", "of")
    place = F.shiftrightunsigned(_place(seed), 54), _place(seed)
    cut = F.shiftrightunsigned("cut_at", 54), F.col("cut_at")
    once_more = (
        F.when(F.col("cut_at").isNull(), 0)
        .when((place[0] < cut[0]) | ((place[0] == cut[0]) & (place[1] < cut[1])), F.col("size"))
        .when(place[1] == cut[1], F.least("size", "cut_words"))
        .otherwise(0)
    )
    return (
        sized.join(plan, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("taken", F.col("whole") * F.col("size") + once_more)
        .drop("of", "whole", "cut_at", "cut_words")
    )


def mix_sources(documents: DataFrame, **settings) -> DataFrame:
    """The mixed corpus: each document as often as the mix repeats it.

    Adds ``repetition`` (from 1) and ``taken``, the words of that repetition, unless the
    documents have columns of these names, which stay. A last repetition in part holds the
    document's first words, joined by single spaces.
    """
    own = documents.columns
    sized = documents.select(F.struct(*own).alias("row"), "doc_id", "source", "text")
    sized = sized.withColumn("size", word_count(F.col("text"))).drop("text")
    plan = plan_mix(written(sized.select("doc_id", "source", "size"), "mix-sizes"), **settings)
    seed = settings.get("seed", 17)
    taken = take(sized, plan, seed).where("taken > 0")
    times = F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int")))
    taken = taken.select("row", "size", "taken", times.alias("repetition"))
    words = F.least("size", F.col("taken") - (F.col("repetition") - 1) * F.col("size"))
    text = F.col("row.text")
    first = F.array_join(
        F.slice(F.regexp_extract_all(text, F.lit(r"([^\x20\x09-\x0D]+)")), F.lit(1), words.cast("int")), " "
    )
    text = F.when(words < F.col("size"), first).otherwise(text).alias("text")
    columns = [text if name == "text" else F.col(f"row.`{name}`") for name in own]
    held = {name.lower() for name in own}
    added = {"repetition": F.col("repetition"), "taken": words}
    return taken.select(*columns, *(value.alias(name) for name, value in added.items() if name not in held))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of 1.5 times the corpus takes."""
    documents = read(spark, folder, "documents")
    sized = written(
        documents.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes"
    )
    taken = take(sized, plan_mix(sized))
    return taken.select("doc_id", "size", "source_size", "target", "taken", "source")
