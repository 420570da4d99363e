"""Join texts that are at most a few edits apart, without comparing all pairs.

A text cut into one piece more than there are edits keeps at least one piece whole. So a
text is filed under its pieces, and looked for under all substrings of a possible partner
that stand near enough to where the piece was. Only texts that share such a piece are
compared. Pieces belong to a group (say, a birth date), and both together make the join
key: a group with very many texts is spread over tasks by its pieces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _piece(length: Column, number: int, pieces: int) -> tuple[Column, Column]:
    """Start (from 0) and size of a piece of a text of some length; later ones take the rest."""
    longer = F.greatest(F.lit(0), F.lit(number - pieces) + length % pieces)
    size = F.floor(length / pieces) + F.when(F.lit(number - pieces) + length % pieces >= 0, 1).otherwise(0)
    return F.floor(length / pieces) * number + longer, size


def _key(text: Column, length: Column, number: int, start: Column, size: Column) -> Column:
    inside = (start >= 0) & (start + size <= F.length(text)) & (length >= 0)
    part = F.substr(text, (start + 1).cast("int"), size.cast("int"))
    return F.when(inside, F.struct(length.alias("length"), F.lit(number).alias("number"), part.alias("part")))


def _filed(keys: list[Column]) -> Column:
    return F.explode(F.array_distinct(F.array_compact(F.array(*keys)))).alias("_key")


def similar_texts(texts: DataFrame, group: str, text: str, most: int = 2) -> DataFrame:
    """(group, text_a, text_b, distance) of all pairs of different texts of one group that
    are at most ``most`` edits (inserted, deleted or replaced characters) apart.

    ``texts`` holds distinct rows of group and text; text_a is the smaller one. Rows with a
    NULL in either column have no partners. Texts of any length are compared, also empty
    ones."""
    texts = texts.select(F.col(group).alias("_group"), F.col(text).alias("_text"))
    value, length, pieces = F.col("_text"), F.length("_text"), most + 1
    own = [_key(value, length, i, *_piece(length, i, pieces)) for i in range(pieces)]
    sought = []
    for shorter in range(most + 1):
        for i in range(pieces):
            start, size = _piece(length - shorter, i, pieces)
            moves = range(-((most - shorter) // 2), (most + shorter) // 2 + 1)
            sought += [_key(value, length - shorter, i, start + move, size) for move in moves]
    filed = texts.select("_group", F.col("_text").alias("_short"), _filed(own))
    looked = texts.select("_group", F.col("_text").alias("_long"), _filed(sought))
    found = filed.join(looked, ["_group", "_key"]).where("_short != _long")
    pairs = found.select(
        F.col("_group").alias(group), F.least("_short", "_long").alias("text_a"),
        F.greatest("_short", "_long").alias("text_b"), F.levenshtein("_short", "_long", most).alias("distance"),
    )
    return pairs.where("distance >= 0").distinct()
