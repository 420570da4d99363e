"""Learned corpus operators: held-out accuracy, odd texts and their parts by brute force."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import languages, quality, toxicity
from tessera.llm.cuckoo import CuckooFilter
from tessera.llm.lexicon import Automaton, within_one_edit
from tessera.llm.tables import read


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def shares(scores, labels, label):
    """(held-out rows right, held-out rows) by label."""
    joined = scores.where("held_out").join(labels, "doc_id").where(F.col(label).isNotNull())
    right = F.avg((F.col("predicted") == F.col(label)).cast("int"))
    return {row[label]: row[1] for row in joined.groupBy(label).agg(right).collect()}


def test_languages_of_held_out_documents(spark, folder):
    found = languages.language_predictions(spark, folder)
    labels = read(spark, folder, "documents").select("doc_id", "lang")
    right = found.where("held_out").join(labels, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.98


def test_quality_of_held_out_documents(spark, folder):
    right = shares(quality.quality_scores(spark, folder), read(spark, folder, "labels"), "quality")
    assert min(right.values()) > 0.95


def test_toxicity_of_held_out_documents(spark, folder):
    right = shares(toxicity.toxicity_scores(spark, folder), read(spark, folder, "labels"), "toxic")
    assert right[0] > 0.98
    assert right[1] > 0.8


def test_odd_texts_have_defined_scores(spark):
    schema = "doc_id long, text string, lang string, label int, language string"
    # Made-up texts for the test; the insult is the only word that tells the classes apart.
    rows = [(i, f"the plain words {i} of text {i * 7} are fine", "en", 0, None) for i in range(40)]
    rows += [(100 + i, f"you are {i} dolt said {i * 3}", "en", 1, None) for i in range(40)]
    rows += [(200, None, "en", 1, None), (201, "", None, None, None), (202, "123 ...", "xx", 0, None), (203, "a", "en", None, None)]
    table = spark.createDataFrame(rows, schema)
    odd = table.where("doc_id >= 200")

    model = languages.fit_languages(table)
    found = {r.doc_id: r for r in languages.identify(odd.drop("language"), model).collect()}
    assert [found[i].language.lang for i in range(200, 204)] == ["und", "und", "und", "en"]
    assert languages.keep_identified(table.limit(0), model).count() == 0
    untrained = languages.fit_languages(table.limit(0))
    assert {r.language.lang for r in languages.identify(table.drop("language"), untrained).collect()} == {"und"}

    scores = [r.quality for r in quality.score_quality(odd, quality.fit_quality(table)).collect()]
    assert all(0 <= score <= 1 for score in scores)
    one_class = quality.fit_quality(table.where("label = 1"))
    assert quality.score_quality(odd, one_class).where("quality > 0.9").count() == 4

    lexicon = toxicity.fit_lexicon(table)
    assert "dolt" in lexicon.terms | lexicon.strict
    assert toxicity.score_toxicity(odd, lexicon).where("toxicity = 0").count() == 4
    quoted = [(1, 'they wrote "what a dolt" there'), (2, "what a dolt you are"), (3, "nothing here")]
    table = spark.createDataFrame(quoted, "doc_id long, text string")
    found = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(table, lexicon).collect()}
    assert found[3] == 0 < found[1] < 0.5 < found[2]
    nobody = toxicity.fit_lexicon(table.select("text", F.lit(0).alias("label")))
    assert toxicity.score_toxicity(table, nobody).where("toxicity > 0").count() == 0


def test_samples_hold_each_text_once(spark, monkeypatch):
    # Made-up texts for the test, each a hundred times.
    rows = [(f"text {'abcdefghij'[i]} of {'some other'.split()[i % 2]} kind", i % 2, "en") for i in range(10)] * 100
    table = spark.createDataFrame(rows, "text string, label int, lang string")
    seen, learn = [], quality.dual_coordinate_descent
    monkeypatch.setattr(quality, "dual_coordinate_descent", lambda rows, *rest: seen.append(len(rows)) or learn(rows, *rest))
    quality.fit_quality(table, sample=10)
    assert seen == [8, 10]
    assert languages.fit_languages(table, sample=10).languages == ["en"] * 3


@pytest.fixture(scope="module")
def insults(spark):
    """Made-up labelled texts for the test, in which only the insults tell the classes apart."""
    rows = [(f"the plain words {i} of text {i * 7} are fine", 0) for i in range(150)]
    rows += [(f"you are {i} dolt said {i * 3} nitwit", 1) for i in range(150)]
    return spark.createDataFrame(rows, "text string, label int")


def test_harmless_quotations_and_copies_keep_a_term(spark, insults):
    # Made-up texts for the test: quotations, and copies of one harmless text.
    rows = [(f"he wrote {i} “dolt” there", 0) for i in range(30)] + [("a dolt is a fool", 0)] * 30
    lexicon = toxicity.fit_lexicon(insults.union(spark.createDataFrame(rows, insults.schema)))
    assert {"dolt", "nitwit"} <= lexicon.terms | lexicon.strict
    rows = [(f"some {i} dolt was here", 0) for i in range(30)]
    lexicon = toxicity.fit_lexicon(insults.union(spark.createDataFrame(rows, insults.schema)))
    assert "dolt" not in lexicon.terms | lexicon.strict and "nitwit" in lexicon.terms


def test_terms_are_found_beside_any_punctuation(spark, insults):
    # Made-up insults for the test.
    texts = ["you dolt… go", "you dolt—go", "DOLT‽", "“dolt” is what they said", "they said «dolt»", "dolts’ and folk"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    scored = toxicity.score_toxicity(table, toxicity.fit_lexicon(insults)).orderBy("doc_id").collect()
    assert [row.toxic_words for row in scored] == [1, 1, 1, 1, 1, 0]
    assert [row.toxicity > 0.5 for row in scored] == [True, True, True, False, False, False]
    assert [row.text for row in scored] == texts


def distance(one, other):
    """Edits between two words, a swap of neighbours counting as one."""
    table = {(i, j): i + j for i in range(len(one) + 1) for j in range(len(other) + 1) if not i or not j}
    for i, x in enumerate(one, 1):
        for j, y in enumerate(other, 1):
            table[i, j] = min(table[i - 1, j] + 1, table[i, j - 1] + 1, table[i - 1, j - 1] + (x != y))
            if i > 1 and j > 1 and x == other[j - 2] and y == one[i - 2]:
                table[i, j] = min(table[i, j], table[i - 2, j - 2] + 1)
    return table[len(one), len(other)]


def test_a_typo_of_a_long_term_is_enough(spark):
    # Made-up texts and insults for the test.
    rows = [(f"the plain words {i} of text {i * 7} are fine", 0) for i in range(150)]
    rows += [(f"you are {i} blockheads said {i * 3}", 1) for i in range(150)]
    lexicon = toxicity.fit_lexicon(spark.createDataFrame(rows, "text string, label int"))
    lexicon.terms, lexicon.stems = {"blockheads", "dolts"}, set()
    texts = ["you bolckheads", "you blokheads", "you doltz", "they said “blockhaeds” there", "you bolkheads"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    scored = toxicity.score_toxicity(table, lexicon).orderBy("doc_id").collect()
    assert [row.toxicity >= 0.5 for row in scored] == [True, True, False, False, False]
    assert [row.toxic_words for row in scored] == [1, 1, 1, 1, 0]


def test_automaton_matches_edit_distance():
    draw = random.Random(3)

    def word(low, high):
        return "".join(draw.choice("abc") for _ in range(draw.randint(low, high))).encode()

    for _ in range(30):
        terms, stems, strict = {word(3, 6) for _ in range(4)}, {word(3, 4)}, {word(2, 3)}
        tried = [word(1, 7) for _ in range(200)]
        ends = np.cumsum(list(map(len, tried)))
        data = np.frombuffer(b"".join(tried), np.uint8)
        found = Automaton(terms, stems, strict).match(data, ends - list(map(len, tried)), ends)
        for text, kind in zip(tried, found):
            exact = text in terms | strict or any(text.startswith(stem) for stem in stems)
            near = any(distance(text, term) == 1 for term in terms)
            assert kind == (1 if exact else 2 if near else 0)
        assert all(within_one_edit(x, y) == (distance(x, y) == 1) for x in tried[:20] for y in tried if x != y)


def test_cuckoo_filter_forgets_removed_keys():
    keys = np.random.default_rng(0).integers(0, 2**63, 20000).astype(np.uint64)
    held = CuckooFilter.of(keys[:10000])
    assert held.may_hold(keys[:10000]).all()
    assert held.may_hold(keys[10000:]).mean() < 0.01
    held.remove(keys[:5000])
    assert held.may_hold(keys[5000:10000]).all()
    assert held.may_hold(keys[:5000]).mean() < 0.01
