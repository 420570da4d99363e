"""Find secrets in texts: passwords and keys in assignments, access keys, hex keys, and
tokens that carry a checksum.

An Aho-Corasick automaton over all keywords reads each text once; regular expressions are
tried only where a keyword begins. A hexadecimal key has no keyword of its own, so a
second automaton reads the text with every hex digit written as one letter and looks for
a run of them. Tokens with an embedded checksum count only if it is right.

Letters of keywords match in either case, ASCII only. Matches of one kind never overlap,
the leftmost first; those too short are dropped after that. Kinds may overlap. Null and
empty texts hold no secrets. Repeated rows are searched each, also those without an id.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import read

HEX_LENGTH = 32
_BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def _ends_with_crc(match: re.Match[bytes]) -> bool:
    """Whether the last six characters are the CRC-32 of those after the prefix, in base 62."""
    body, found = match[1][:-6], 0
    for letter in match[1][-6:].decode():
        found = found * 62 + _BASE62.index(letter)
    return found == zlib.crc32(body)


@dataclass(frozen=True)
class Rule:
    """A kind of secret: it begins with one of ``keywords`` and matches ``pattern`` there."""

    kind: str
    keywords: tuple[str, ...]
    pattern: re.Pattern[bytes]
    valid: Callable[[re.Match[bytes]], bool]


RULES = (
    Rule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        re.compile(
            rb"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
        ),
        lambda match: len(match[2]) >= 8,
    ),
    Rule("access", ("akia",), re.compile(rb"AKIA[A-Z0-9]+"), lambda match: len(match[0]) >= 16),
    Rule("hex", (), re.compile(rb"[0-9a-f]+"), lambda match: len(match[0]) >= HEX_LENGTH),
    # Tokens of code hosts and package registries end with a checksum.
    Rule(
        "checked",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
        re.compile(rb"(?:gh[pousr]|npm)_([A-Za-z0-9]{36})(?![A-Za-z0-9])"),
        _ends_with_crc,
    ),
)
KINDS = [rule.kind for rule in RULES]
#: The kinds that need no checksum.
PLAIN_KINDS = KINDS[:3]

_LOWER = bytes(range(256)).lower()
_HEX = bytes(ord("h") if byte in b"0123456789abcdef" else ord(" ") for byte in range(256))
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


@lru_cache(maxsize=1)
def _automata() -> tuple[ahocorasick.Automaton, ahocorasick.Automaton]:
    keywords, digits = ahocorasick.Automaton(), ahocorasick.Automaton()
    for number, rule in enumerate(RULES):
        for keyword in rule.keywords:
            keywords.add_word(keyword, (number, len(keyword)))
    digits.add_word("h" * HEX_LENGTH, (KINDS.index("hex"), HEX_LENGTH))
    keywords.make_automaton()
    digits.make_automaton()
    return keywords, digits


def _starts(data: bytes) -> Iterator[tuple[int, int]]:
    """Rule number and byte position wherever a keyword begins."""
    for automaton, table in zip(_automata(), (_LOWER, _HEX)):
        for last, (rule, length) in automaton.iter(data.translate(table).decode("latin-1")):
            yield rule, last + 1 - length


def _spans(data: bytes) -> list[tuple[int, int, int]]:
    """(start, rule number, end) of the secrets in a text, in order; offsets in bytes."""
    done, found = [0] * len(RULES), []
    for number, start in _starts(data):
        if start < done[number]:
            continue
        match = RULES[number].pattern.match(data, start)
        if match:
            done[number] = match.end()
            if RULES[number].valid(match):
                found.append((start, number, match.end()))
    return sorted(found)


def _characters(data: bytes, spans: list[tuple[int, int, int]]) -> list[dict[str, object]]:
    """The spans with offsets in characters."""
    if not spans:
        return []
    codes = np.frombuffer(data, np.uint8)
    count = np.concatenate([[0], np.cumsum((codes & 0xC0) != 0x80)])
    return [{"kind": KINDS[rule], "start": int(count[start]), "end": int(count[end])} for start, rule, end in spans]


def find_secrets(text: Column) -> Column:
    """All secrets of a text as an array of (kind, start, end) by start, then kind;
    offsets count characters, the end is exclusive."""

    @F.arrow_udf("array<struct<kind string, start long, end long>>")
    def found(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            texts = (text.as_py().encode() if text.is_valid else b"" for text in column)
            yield pa.array([_characters(data, _spans(data)) for data in texts], _SPANS)

    return found(text)


def without_secrets(documents: DataFrame, mask: str = "[secret]") -> DataFrame:
    """The documents with every secret in ``text`` replaced; overlapping ones by one mask."""
    spans = find_secrets(F.col("text"))
    start = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("end"))

    def cut(done: Column, span: Column) -> Column:
        between = F.substring(F.col("text"), (done["end"] + 1).cast("int"), (span["start"] - done["end"]).cast("int"))
        apart = F.concat(done["text"], between, F.lit(mask))
        text = F.when(span["start"] >= done["end"], apart).otherwise(done["text"])
        return F.struct(text.alias("text"), F.greatest(done["end"], span["end"]).alias("end"))

    def rest(done: Column) -> Column:
        return F.concat(done["text"], F.substr(F.col("text"), (done["end"] + 1).cast("int")))

    return documents.withColumn("text", F.aggregate(spans, start, cut, rest))


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many secrets of each kind every document holds, and where."""
    documents = read(spark, folder, "documents")
    found = documents.select("doc_id", find_secrets(F.col("text")).alias("secrets"))
    plain = F.filter("secrets", lambda span: span["kind"].isin(PLAIN_KINDS))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda span: span["kind"] == kind)).cast("long")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(listed(plain), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )
