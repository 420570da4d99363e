"""Toxicity scores from a learned lexicon, misspellings included, in context.

The lexicon holds words that stand in many different contexts of texts labelled toxic
and, for the size of both classes, next to never in other texts, and stems with the same
property over all words they begin. A context is the word before. Counting contexts
rather than texts gives copies of a text no weight, and other texts may quote a term. A Levenshtein automaton over the lexicon's trie also finds terms with
one typo (a letter changed, missing or too many, or two swapped), except words that the other texts use; terms with several such neighbours, as
in languages with many endings, must match exactly.

Each find adds to the score by its context window: less inside quotation marks (someone
is quoted), fully otherwise. Null and empty texts score 0, as do all texts if nothing is
labelled toxic. Repeated rows score alike; other columns are kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.lexicon import EXACT, FUZZY, Automaton, within_one_edit
from tessera.llm.tables import held_out, labelled_texts, read, written
from tessera.llm.words import ALPHANUMERIC, Words, chunks, find_words, mix, text_bytes

#: Words on either side that tell a quotation from abuse.
CONTEXT = 6
#: Terms shorter than this must match exactly; their neighbours are other words.
FUZZY_LENGTH = 5
STEM_LENGTHS = range(4, 9)
#: Chance that a text is toxic given one find. One likely typo is no proof, two are; a word
#: of ``CLEAR_LENGTH`` bytes or more is hardly close to a term by chance.
CHANCES = {EXACT: 0.9, FUZZY: 0.45}
CLEAR_LENGTH, CLEAR_CHANCE = 8, 0.6
#: What remains of the chance between quotation marks.
QUOTED = 0.2
_QUOTES = "“”„«»"


@dataclass
class ToxicLexicon:
    """Terms, terms that must match exactly, stems, and harmless words close to terms."""

    terms: set[str]
    strict: set[str]
    stems: set[str]
    harmless: set[str]


def _plain(text: str) -> Column:
    """A text in lower case with only its words, spaces and straight quotation marks."""
    marked = F.translate(F.lower(text), _QUOTES, '"' * len(_QUOTES))
    return F.regexp_replace(marked, r'[^\p{L}\p{M}\p{N}"]+', " ")


def _quoted(part: pa.Array, words: Words) -> np.ndarray:
    """Whether each word has a quotation mark on both sides, ``CONTEXT`` words away at most."""
    data, offsets = text_bytes(part)
    marks = np.concatenate([[0], np.cumsum(data == ord('"'))])
    text = np.repeat(np.arange(len(part)), np.diff(words.first))
    low, high = offsets[text], offsets[text + 1]
    low[CONTEXT + 1 :] = np.maximum(low[CONTEXT + 1 :], words.ends[: -CONTEXT - 1])
    high[: -CONTEXT - 1] = np.minimum(high[: -CONTEXT - 1], words.starts[CONTEXT + 1 :])
    return (marks[words.starts] > marks[low]) & (marks[high] > marks[words.ends])


def _strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    places = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data[places]))


def word_uses(labelled: DataFrame, contexts_of: tuple[int, ...]) -> DataFrame:
    """(label, word, before) of all words, except for quoted ones where the label is 0.

    ``before`` is a hash of the word before, or 0 for labels not in ``contexts_of``. Most
    repeated rows are left out.
    """

    def uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            low = 0
            for part in chunks(batch.column("text")):
                words = find_words(part, ALPHANUMERIC)
                own = batch.column("label").slice(low, len(part)).to_numpy()
                low += len(part)
                labels = np.repeat(own, np.diff(words.first))
                before = np.concatenate([np.zeros(1, np.uint64), words.hashes])[:-1]
                before[words.first[:-1][np.diff(words.first) > 0]] = 0
                before[~np.isin(labels, contexts_of)] = 0
                kept = np.flatnonzero((labels == 1) | ~_quoted(part, words))
                keys = np.stack([labels.astype(np.uint64), words.hashes, before])[:, kept]
                kept = kept[np.unique(mix(mix(keys[1] + keys[0]) + keys[2]), return_index=True)[1]]
                found = _strings(text_bytes(part)[0], words.starts[kept], words.ends[kept])
                columns = [pa.array(labels[kept]), found, pa.array(before[kept].view(np.int64))]
                yield pa.record_batch(columns, names=["label", "word", "before"])

    plain = labelled.select(F.col("label").cast("int").alias("label"), _plain("text").alias("text"))
    return plain.mapInArrow(uses, "label int, word string, before long")


def _begun(evidence: DataFrame) -> DataFrame:
    """The rows of words once for each stem that begins them."""
    stems = F.transform(F.array(*map(F.lit, STEM_LENGTHS)), lambda n: F.when(F.length("word") > n, F.left("word", n)))
    return evidence.withColumn("stem", F.explode(stems)).where("stem is not null")


def _stems(evidence: DataFrame) -> DataFrame:
    sums = [F.sum(x).alias(x) for x in ("contexts", "others")]
    return _begun(evidence).groupBy("stem").agg(*sums, F.count("*").alias("words")).where("words >= 4")


def fit_lexicon(labelled: DataFrame, tolerance: float = 0.01, stem_tolerance: float = 0.005) -> ToxicLexicon:
    """Learn from rows of text and label (1 toxic, 0 not); all rows count.

    A word or stem is taken if it has too many toxic contexts to be there by chance, given
    how many words there are, and its contexts in other texts, quotations aside, are at most
    ``tolerance`` times as frequent there. Frequencies are per letter of distinct texts.
    Stems also find words that no labelled text has, so ``stem_tolerance`` is lower.

    Most words are ruled out by counting one context for each word that other texts have;
    only for those left are all contexts there compared.
    """
    labelled = labelled.where("text is not null and label in (0, 1)").select("text", "label")
    texts = labelled.select("label", F.xxhash64("text").alias("text"), F.length("text").alias("n")).distinct()
    sizes = {row["label"]: row["n"] for row in texts.groupBy("label").agg(F.sum("n").alias("n")).collect()}
    if not sizes.get(1):
        return ToxicLexicon(set(), set(), set(), set())
    counts = [F.count_if(F.col("label") == label).alias(name) for label, name in ((1, "contexts"), (0, "others"))]
    evidence = written(word_uses(labelled, (1,)).distinct().groupBy("word").agg(*counts), "word-evidence")
    surprise = np.log((sizes[1] + sizes.get(0, 0) + 1) / sizes[1])
    enough = max(4.0, float((np.log(evidence.count() + 1) + 3) / max(surprise, 0.1)))

    def telling(table: DataFrame, tolerance: float) -> DataFrame:
        most = tolerance * sizes.get(0, 0) / sizes[1]
        return table.where((F.col("contexts") >= enough) & (F.col("others") <= most * F.col("contexts")))

    shared = evidence.where("others > 0")
    left = _begun(shared).join(telling(_stems(evidence), stem_tolerance), "stem", "left_semi").select("word")
    left = written(left.union(telling(shared, tolerance).select("word")).distinct(), "words-left")
    others = word_uses(labelled.where("label = 0"), (0,)).join(left, "word", "left_semi").distinct()
    others = others.groupBy("word").agg(F.count("*").alias("uses"))
    evidence = written(
        evidence.join(others, "word", "left").select("word", "contexts", F.coalesce("uses", "others").alias("others")),
        "word-evidence",
    )

    terms = {row["word"] for row in telling(evidence, tolerance).select("word").collect()}
    found = sorted(row["stem"] for row in telling(_stems(evidence), stem_tolerance).select("stem").collect())
    shortest: set[str] = set()
    for stem in found:
        if not any(stem[:n] in shortest for n in STEM_LENGTHS if n < len(stem)):
            shortest.add(stem)
    terms = {x for x in terms if not any(x[:n] in shortest for n in STEM_LENGTHS)}

    strict = {x for x in terms if len(x) < FUZZY_LENGTH}
    automaton = _automaton(ToxicLexicon(terms - strict, strict, shortest, set()))

    def fuzzy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(0))
            close = automaton.match(data, offsets[:-1], offsets[1:]) == FUZZY
            yield batch.filter(pa.array(close))

    close = evidence.where("others > 0").select("word").mapInArrow(fuzzy, "word string")
    harmless = {row["word"] for row in close.collect()}
    for term in terms - strict:
        if sum(within_one_edit(term.encode(), word.encode()) for word in harmless) > 1:
            strict.add(term)
    return ToxicLexicon(terms - strict, strict, shortest, harmless)


def _automaton(lexicon: ToxicLexicon) -> Automaton:
    kinds = lexicon.terms, lexicon.stems, lexicon.strict
    return Automaton(*({word.encode() for word in words} for words in kinds))


def score_toxicity(documents: DataFrame, lexicon: ToxicLexicon) -> DataFrame:
    """Add (or replace) ``toxicity`` (0 to 1) and ``toxic_words`` (finds) in documents with a text."""
    automaton, harmless = _automaton(lexicon), {x.encode() for x in lexicon.harmless}
    kind = pa.struct([("score", pa.float64()), ("finds", pa.int32())])

    def score(part: pa.Array) -> pa.Array:
        words = find_words(part, ALPHANUMERIC)
        data, quoted = text_bytes(part)[0], _quoted(part, words)
        found = automaton.match(data, words.starts, words.ends)
        clean, finds = np.ones(len(part)), np.zeros(len(part), np.int32)
        hits = np.flatnonzero(found)
        for text, hit in zip(np.searchsorted(words.first, hits, "right") - 1, hits):
            if found[hit] == FUZZY and data[words.starts[hit] : words.ends[hit]].tobytes() in harmless:
                continue
            clear = found[hit] == FUZZY and words.ends[hit] - words.starts[hit] >= CLEAR_LENGTH
            chance = CLEAR_CHANCE if clear else CHANCES[found[hit]]
            clean[text] *= 1 - chance * (QUOTED if quoted[hit] else 1)
            finds[text] += 1
        return pa.StructArray.from_arrays([pa.array(1 - clean), pa.array(finds)], fields=list(kind))

    @F.arrow_udf("score double, finds int")
    def judged(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            parts = [score(part) for part in chunks(column)]
            yield pa.concat_arrays(parts) if parts else pa.array([], kind)

    scored = documents.withColumn("_toxic", judged(_plain("text")))
    added = {"toxicity": F.col("_toxic.score"), "toxic_words": F.col("_toxic.finds")}
    return scored.withColumns(added).drop("_toxic")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from labels of four fifths of them."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    labels = read(spark, folder, "labels").select("doc_id", F.col("toxic").alias("label"))
    labels = labels.where(~held_out(F.col("doc_id")) & F.col("label").isNotNull())
    scored = score_toxicity(documents, fit_lexicon(labelled_texts(documents, labels)))
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
        "toxic_words",
    )
