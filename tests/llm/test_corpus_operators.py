"""Corpus operators against plain Python versions on small made-up documents."""

import re
from collections import defaultdict

import numpy as np
import pytest

from tessera.llm import contamination, hosts, lines, mixing, near_duplicates, passages, search

SCHEMA = "doc_id long, text string, lang string, source string, n_words int, matches string"
PASSAGE = " ".join(f"shared{i}" for i in range(40))
LINE = "This line stands in a lot of documents, over and over."


def words(start, count):
    return " ".join(f"w{i}" for i in range(start, start + count))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, shared lines and passages, nulls, blanks and odd columns."""
    texts = [
        words(0, 60),
        words(0, 60),
        words(0, 58) + " other end",
        f"{LINE}\n{words(100, 30)}",
        f"  {LINE.upper()}\t\n{words(200, 30)}",
        f"{words(300, 30)}\n{LINE}\n{LINE}",
        f"{LINE}\r\n{words(400, 10)} {PASSAGE}",
        f"{LINE}\n{PASSAGE} {words(500, 10)}",
        None,
        "",
        " \n\n ",
        "one",
        "One",
        "the " * 50,
        words(600, 20000) + " " + PASSAGE,
        "Ünïcode straße 日本語 " * 9,
    ]
    found = [(i, text, None if i % 5 == 0 else "en", f"s{i % 3}" if i % 4 else None, i, "x") for i, text in enumerate(texts)]
    return found + [found[3], (None, words(0, 60), None, None, None, None)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def unique(rows):
    return {(-1 if row[0] is None else row[0]): row[1] or "" for row in rows}


def test_shared_lines_stay_in_their_last_document(spark, rows, documents, nothing):
    def key(line):
        return re.sub("[A-Z]", lambda m: m.group().lower(), line.strip(" \t\n\v\f\r"))

    holders = defaultdict(set)
    for doc, text in unique(rows).items():
        for line in text.split("\n"):
            holders[key(line)].add(doc)
    found = lines.drop_shared_lines(documents, lines.LineIndex.of(documents)).collect()
    assert len(found) == len(rows)
    for row in found:
        doc = -1 if row.doc_id is None else row.doc_id
        own = unique(rows)[doc].split("\n")
        kept = [x for x in own if len(key(x)) < 40 or len(holders[key(x)]) < 5 or doc == max(holders[key(x)])]
        assert (row.text or "", row.n_lines, row.n_dropped) == ("\n".join(kept), len(own), len(own) - len(kept))
    assert lines.drop_shared_lines(nothing, lines.LineIndex.of(nothing)).count() == 0


@pytest.mark.parametrize(("shard", "task"), [(lines.SHARD_KEYS, lines.TASK_LINES), (1, 2)])
def test_line_index_forgets_removed_documents(spark, documents, monkeypatch, shard, task):
    """Also with as many shards and tasks as possible."""
    monkeypatch.setattr(lines, "SHARD_KEYS", shard)
    monkeypatch.setattr(lines, "TASK_LINES", task)
    index = lines.LineIndex.of(documents)
    assert index.shared.count() == 1
    smaller = index.remove(documents.where("doc_id in (6, 7)"))
    assert smaller.shared.count() == 0
    assert lines.drop_shared_lines(documents, smaller).where("n_dropped > 0").count() == 0
    again = smaller.add(documents.where("doc_id in (6, 7)"))
    dropped = [lines.drop_shared_lines(documents, x).groupBy().sum("n_dropped").first()[0] for x in (index, again)]
    assert dropped[0] == dropped[1] > 0


@pytest.mark.parametrize("block", [contamination.BLOCK_BYTES, 150])
def test_contamination_marks_every_word_of_a_window(spark, documents, nothing, monkeypatch, block):
    monkeypatch.setattr(contamination, "BLOCK_BYTES", block)
    items = [("a", PASSAGE), ("b", "ONE"), ("c", None), ("d", words(5, 13)), ("d", ""), ("e", words(5, 12) + " x")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = contamination.find_contamination(documents.withColumnRenamed("matches", "x"), benchmark)
    found = {row.doc_id: (row.n_hit, {m.item_id for m in row.matches}, row.contaminated) for row in found.collect()}
    assert found[0] == found[1] == found[None] == (13, {"d"}, True)
    assert found[7] == (40, {"a"}, True)
    assert found[11] == found[12] == (1, {"b"}, True)
    assert found[14] == (40, {"a"}, False)
    assert found[8] == found[9] == found[13] == (0, set(), False)
    kept = contamination.remove_contaminated(documents, benchmark)
    assert kept.columns == documents.columns
    assert kept.where("doc_id in (0, 7, 11)").count() == 0
    assert kept.where("doc_id in (8, 13, 14)").count() == 3
    assert contamination.remove_contaminated(documents, benchmark.limit(0)).count() == documents.count()
    assert contamination.remove_contaminated(nothing, benchmark).count() == 0


def test_longest_match_joins_neighbouring_windows(spark):
    docs = spark.createDataFrame([(1, f"before {PASSAGE} after")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(9, f"x y {PASSAGE}")], "item_id long, text string")
    (match,) = contamination.find_contamination(docs, benchmark).first().matches
    assert (match.item_id, match.start, match.words, match.item_start) == ("9", 1, 40, 2)


def test_mix_reaches_its_targets(spark, documents, nothing):
    sized = documents.withColumn("size", mixing.word_count(documents.text)).select("doc_id", "source", "size")
    rows = mixing.take(sized, mixing.plan_mix(sized)).collect()
    assert len(rows) == documents.count()
    assert all(row.taken <= 2 * row["size"] and row.target <= 2 * row.source_size for row in rows)
    total = sum(row["size"] for row in rows)
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    for source, target in targets.items():
        taken = sum(row.taken for row in rows if row.source == source)
        assert abs(taken - target) <= 1 + max(row["size"] for row in rows if row.source == source and row.doc_id == 3 or row["size"] < 70)
    mixed = mixing.mix_sources(documents)
    assert mixed.where(mixing.word_count(mixed.text) != mixed.taken).count() == 0
    assert mixing.mix_sources(nothing).count() == 0


def test_targets_stop_at_the_cap_and_share_the_excess(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 100), (None, 90)], "source string, source_size long")
    found = {row.source: row.target for row in mixing.source_targets(sizes, (5.0, 2.0, 1.0), 1.5, 2.0).collect()}
    # 450 words: a stops at 20; of 430 at weights 2, 1, 5 the null source stops at 180 and
    # b and c share 250 as 2 to 1.
    assert found == pytest.approx({"a": 20, None: 180, "b": 500 / 3, "c": 250 / 3})


def test_near_duplicates_match_all_pairs(spark, rows, documents, nothing):
    def sets(text, size):
        found = text.encode().lower().split()
        return {tuple(found[i : i + size]) for i in range(max(1, len(found) - size + 1))} if found else set()

    for size in (2, 5):
        own = {doc: sets(text, size) for doc, text in unique(rows).items()}
        root = {doc: doc for doc in own}
        for a in sorted(own):
            for b in sorted(own):
                if own[a] and 100 * len(own[a] & own[b]) >= 80 * len(own[a] | own[b]):
                    low, high = sorted((root[a], root[b]))
                    root = {doc: low if x == high else x for doc, x in root.items()}
        groups = near_duplicates.near_duplicate_groups(documents, words=size).collect()
        name = {near_duplicates._FIRST: -1}
        assert {name.get(r.doc, r.doc): (r.shingles, name.get(r.component, r.component)) for r in groups} == {
            doc: (len(own[doc]), root[doc]) for doc in own
        }
    assert near_duplicates.keep_one_of_each(nothing).count() == 0


def test_spanning_links_connect_without_listing_all_pairs():
    sets = [np.arange(100, dtype=np.uint64) + np.uint64(i // 10) for i in range(50)]
    links = near_duplicates.spanning_links(np.arange(50), sets, 80)
    assert len(links) == 49


def test_repeated_passages_lose_their_later_copies(rows, documents, nothing):
    seen, want = set(), {}
    for doc, text in sorted(unique(rows).items()):
        own = text.encode().split()
        gone = set()
        for i in range(len(own) - 19):
            window = tuple(own[i : i + 20])
            gone |= set(range(i, i + 20)) if window in seen else set()
            seen.add(window)
        want[doc] = (" ".join(x.decode() for i, x in enumerate(own) if i not in gone), len(own), len(gone))
    columns = documents.withColumnRenamed("n_words", "start")
    found = passages.remove_repeated_passages(columns).collect()
    assert len(found) == len(rows)
    assert {(-1 if r.doc_id is None else r.doc_id): (r.text, r.n_words, r.n_removed) for r in found} == want
    assert passages.remove_repeated_passages(nothing).count() == 0


def test_search_finds_the_exact_best_with_ties(spark):
    random = np.random.default_rng(5)
    vectors = random.integers(-9, 9, (300, 6))
    vectors[50:120] = vectors[0]
    rows = [(i, [x / 256 for x in v]) for i, v in enumerate(vectors.tolist())]
    odd = [(900, None), (901, [None] * 6), (902, [float("nan")] * 6), (903, [float("inf")] * 6)]
    table = search.whole_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"))
    found = search.nearest(table, table.vec_id % 50 == 0).collect()
    assert len(found) == 6 * 5
    for query in range(0, 300, 50):
        scores = vectors @ vectors[query]
        best = sorted((-scores[i], i) for i in range(300) if i != query)[:5]
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert own == [(n, i, -score) for n, (score, i) in enumerate(best, 1)]
    assert search.nearest(table.limit(0), table.vec_id % 50 == 0).count() == 0


def test_url_rules_and_trust(spark):
    def link(host):
        return f'<a HREF="https://{host}/x">'

    pages = [
        ("https://Shop.Example.com/en/a", None, "block", "example.com/en/"),
        ("http://www.example.com/en/?q", None, "allow", "www.example.com/en/"),
        ("https://good.com/a", link("friend.org"), "allow", "com/"),
        ("https://bad.net/es/a", link("else.org"), "block", "net/es/"),
        ("https://spam.org/a#://x", link("bad.net") * 2, "block", None),
        ("https://friend.org", link("good.com"), "allow", None),
        ("https://notcom/a", "", "allow", None),
        ("no scheme", None, "allow", None),
        (None, None, "allow", None),
    ]
    table = spark.createDataFrame([(i, *page[:2]) for i, page in enumerate(pages)], "page_id long, url string, html string")
    found = {row.page_id: (row.verdict, row.rule) for row in hosts.judge_pages(table).collect()}
    assert found == {i: page[2:] for i, page in enumerate(pages)}
    assert hosts.judge_pages(table.limit(0)).count() == 0


def test_hosts_with_few_blocked_pages_spread_distrust(spark):
    pages = [("https://mixed.net/es/", "")] + [(f"https://mixed.net/{i}", "") for i in range(3)]
    pages += [("https://fan.org/", '<a href="https://mixed.net/es/">')]
    table = spark.createDataFrame(pages, "url string, html string")
    found = {row.url: row.verdict for row in hosts.judge_pages(table).collect()}
    assert list(found.values()).count("allow") == 3
    assert found["https://mixed.net/es/"] == found["https://fan.org/"] == "block"


def test_distrust_reaches_distant_hosts(spark):
    pages = [("https://bad.net/es/", "")]
    pages += [(f"https://h{i}.org/", f'<a href="https://{f"h{i - 1}.org" if i else "bad.net"}/">') for i in range(11)]
    table = spark.createDataFrame(pages, "url string, html string")
    assert hosts.judge_pages(table).where("verdict = 'block'").count() == 12


def test_search_reads_lists_only_as_far_as_needed():
    """Clustered vectors: a known lower bound rules out most others before the lists end."""
    draw = np.random.default_rng(4)
    centres = draw.normal(0, 40, (20, 64))
    vectors = np.floor(centres[draw.integers(0, 20, 1000)] + draw.normal(0, 15, (1000, 64)))
    queries = vectors[:30]
    scores = vectors @ queries.T
    bar = np.sort(scores, axis=0)[-6]
    left, read_ = search.within_reach(queries, vectors, bar)
    assert left[scores >= bar].all()
    assert read_ < 0.7 and left.mean() <= search.FEW
    nothing_known = search.within_reach(queries, vectors, np.full(30, -np.inf))
    assert nothing_known[0].all() and nothing_known[1] == 1


def test_search_in_several_query_blocks(spark, monkeypatch):
    draw = np.random.default_rng(6)
    rows = [(i, draw.integers(-9, 9, 8).astype(float).tolist()) for i in range(400)] + [(50, [9.0])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>").repartition(3)
    wanted = {tuple(r) for r in search.nearest(table, table.vec_id % 50 == 0).collect()}
    monkeypatch.setattr(search, "QUERY_BLOCK", 3)
    monkeypatch.setattr(search, "SAMPLE", 40)
    assert {tuple(r) for r in search.nearest(table, table.vec_id % 50 == 0).collect()} == wanted
    assert len(wanted) == 8 * 5
