"""Reports over whole tables against plain Python, one document at a time, and the pipeline."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm import contamination, hosts, lines, mixing, near_duplicates, passages
from tessera.llm.tables import read

ASCII_LOWER = {code: code + 32 for code in range(65, 91)}
SPACES = "\t\n\v\f\r "


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(spark, sf_tiny):
    return {row.doc_id: row.text or "" for row in read(spark, sf_tiny, "documents").select("doc_id", "text").collect()}


def test_shared_lines(spark, sf_tiny, texts):
    def key(line):
        return line.strip(SPACES).translate(ASCII_LOWER)

    holders = defaultdict(set)
    for doc, text in texts.items():
        for line in text.split("\n"):
            holders[key(line)].add(doc)
    shared = {line: max(docs) for line, docs in holders.items() if len(line) >= 40 and len(docs) >= 5}
    wanted = {}
    for doc, text in texts.items():
        own = text.split("\n")
        left = [line for line in own if shared.get(key(line), doc) == doc]
        wanted[doc] = (len(own), len(own) - len(left), digest("\n".join(left)))
    found = {row.doc_id: tuple(row)[1:4] for row in lines.line_dedup_report(spark, sf_tiny).collect()}
    assert shared and found == wanted


@pytest.mark.parametrize("block", [contamination.BLOCK_BYTES, 12000])
def test_contamination(spark, sf_tiny, texts, monkeypatch, block):
    """Also with the benchmark in several blocks."""
    monkeypatch.setattr(contamination, "BLOCK_BYTES", block)

    def words(text):
        return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").translate(ASCII_LOWER))

    windows = defaultdict(set)
    for item in read(spark, sf_tiny, "benchmark").collect():
        own = words(item.text)
        for start in range(max(1, len(own) - 12) if own else 0):
            windows[tuple(own[start : start + 13])].add(str(item.item_id))
    sizes = {len(window) for window in windows}
    wanted = {}
    for doc, text in texts.items():
        own, hit, items = words(text), set(), set()
        for size in sizes:
            for start in range(len(own) - size + 1):
                if (held := windows.get(tuple(own[start : start + size]))):
                    hit.update(range(start, start + size))
                    items |= held
        bad = bool(hit) and 20 * len(hit) >= len(own)
        wanted[doc] = (len(own), len(hit), len(items), digest(",".join(sorted(items))), bad)
    found = {row.doc_id: tuple(row)[1:6] for row in contamination.contamination_report(spark, sf_tiny).collect()}
    assert found == wanted


def test_repeated_passages(spark, sf_tiny, texts):
    seen, wanted = set(), {}
    for doc in sorted(texts):
        own = re.findall("[^\x20\x09-\x0d]+", texts[doc])
        gone = set()
        for start in range(len(own) - 19):
            window = tuple(own[start : start + 20])
            if window in seen:
                gone.update(range(start, start + 20))
            seen.add(window)
        left = [word for i, word in enumerate(own) if i not in gone]
        wanted[doc] = (len(own), len(gone), digest(" ".join(left)))
    found = {row.doc_id: tuple(row)[1:4] for row in passages.passage_dedup_report(spark, sf_tiny).collect()}
    assert found == wanted


def test_near_duplicates(spark, sf_tiny, texts):
    sets = {}
    for doc, text in texts.items():
        own = re.findall("[^\x20\x09-\x0d]+", text.translate(ASCII_LOWER))
        sets[doc] = {tuple(own[i : i + 2]) for i in range(max(1, len(own) - 1))} if own else set()
    root = {doc: doc for doc in texts}

    def top(doc):
        while root[doc] != doc:
            doc = root[doc]
        return doc

    for one in sorted(sets):
        for two in sets:
            if one < two and sets[one] and 100 * len(sets[one] & sets[two]) >= 80 * len(sets[one] | sets[two]):
                low, high = sorted((top(one), top(two)))
                root[high] = low
    wanted = {doc: (len(own), top(doc), top(doc) == doc) for doc, own in sets.items()}
    found = {row.doc_id: tuple(row)[1:4] for row in near_duplicates.near_duplicate_report(spark, sf_tiny).collect()}
    assert found == wanted


def test_mixed_sources(spark, sf_tiny, texts):
    rows = mixing.mixed_documents(spark, sf_tiny).collect()
    sizes = {doc: len(re.findall("[^\x20\x09-\x0d]+", text)) for doc, text in texts.items()}
    held, taken = Counter(), Counter()
    for row in rows:
        held[row.source] += row.size
        taken[row.source] += row.taken
        assert row.size == sizes[row.doc_id] and 0 <= row.taken <= 2 * row.size
    order = sorted(held, key=lambda source: (source is None, source or ""))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(order)}
    left, targets = 1.5 * sum(sizes.values()), {}
    while True:
        open_ = [source for source in order if source not in targets]
        share = {s: left * weights[s] / sum(weights[x] for x in open_) for s in open_}
        full = [s for s in open_ if share[s] > 2 * held[s]]
        targets |= {s: 2.0 * held[s] for s in full}
        left -= sum(2 * held[s] for s in full)
        if not full:
            targets |= share
            break
    assert len(rows) == len(texts)
    for row in rows:
        assert row.target == pytest.approx(targets[row.source]) and row.source_size == held[row.source]
    assert all(abs(taken[s] - targets[s]) <= 1 for s in order)


def test_page_rules(spark, sf_tiny):
    rules = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
             ("block", "net", "/es/"), ("block", "net", "/fr/")]
    urls = {row.page_id: row.url for row in read(spark, sf_tiny, "pages").select("page_id", "url").collect()}
    for row in hosts.page_verdicts(spark, sf_tiny).collect():
        match = re.search(r"://([^/?#]*)([^?#]*)", urls[row.page_id] or "")
        host, path = (match[1].translate(ASCII_LOWER), match[2]) if match else ("", "")
        fitting = [
            (len(h) + len(p), verdict, h + p) for verdict, h, p in rules
            if (host == h or host.endswith("." + h)) and path.startswith(p)
        ]
        best = max(fitting, default=(0, None, None))
        assert (row.host, row.path, row.rule) == (host, path, best[2])
        assert row.verdict == best[1] if best[1] else row.verdict in ("allow", "block")


def test_pipeline_keeps_columns_that_clash(spark, sf_tiny, tmp_path):
    """Extra columns are named like those that the stages add for themselves."""
    names = ["language", "n_lines", "n_dropped", "n_words", "matches", "contaminated", "taken", "size", "doc"]
    documents = read(spark, sf_tiny, "documents")
    more = documents.withColumns({name: F.concat(F.lit(f"{name} of "), F.col("doc_id")) for name in names})
    more.write.parquet(str(tmp_path / "documents.parquet"))
    read(spark, sf_tiny, "benchmark").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = read(spark, str(tmp_path), "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns, name
    mixed = corpus_pipeline.run(spark, str(tmp_path))
    assert set(docs.columns) < set(mixed.columns)
    rows = mixed.select("doc_id", *names).collect()
    assert 0 < len(rows) and all(row[name] == f"{name} of {row.doc_id}" for row in rows for name in names)
    plain = corpus_pipeline.run(spark, sf_tiny)
    assert plain.select("doc_id").exceptAll(mixed.select("doc_id")).count() == 0
