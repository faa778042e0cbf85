"""Licence scans, whitening and ranked search against brute force on small tables made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from keelson.llm import jobs, lexical_search
from keelson.llm.lexical_search import build_search_index, search_documents
from keelson.llm.license_scan import PHRASES, scan_licenses
from keelson.llm.license_texts import APACHE, BSD, MIT
from keelson.llm.whitening import fit_whitening, whiten_embeddings, whole_vectors

DOCS = "doc_id long, text string, score string, labels string, n_words string"
WORDS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORDS.findall(text or "")]


def table(spark, texts):
    """Documents whose other columns have the names of results, one row twice, and rows without id or text."""
    rows = [(i, t, "x", "y", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, None, "x", "y", "z"), (None, "lost mit license", "x", "y", "z")], DOCS)


def base(text):
    found = words(text)
    places = []
    for label, phrase in PHRASES.items():
        wanted = phrase.split()
        places += [(i, label) for i in range(len(found)) if found[i : i + len(wanted)] == wanted]
    return len(found), len(places), min(places)[0] if places else None, max(places)[0] if places else None, {p[1] for p in places}


def test_licences_by_phrase_match_brute_force(spark):
    rng = random.Random(1)
    parts = ["MIT", "license", "License,", "apache", "general", "public", "İx", "x-mit", "GENERAL\npublic LICENSE"]
    texts = ["", " .,\t", "mit license", "mit-license", *(" ".join(rng.choices(parts, k=rng.randrange(1, 60))) for _ in range(200))]
    docs = table(spark, texts)
    got = Counter((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, tuple(r.base_labels)) for r in scan_licenses(docs).collect())
    want = Counter((r.doc_id, *(b := base(r.text))[:4], tuple(sorted(b[4]))) for r in docs.collect())
    assert got == want


def test_licence_notices_are_found_where_they_stand(spark):
    rng = random.Random(2)
    prose = " ".join(f"w{rng.randrange(500)}" for _ in range(400))
    edited = MIT.replace("free of charge, ", "").replace("WITHOUT WARRANTY", "without any other warranty")
    texts = [
        prose + BSD + prose,
        edited + prose,
        APACHE[:200],
        "licensed under CC BY-NC 4.0.",
        prose,
        "subject to the following conditions you may use the software for any purpose",
        (MIT + prose) * 40,
    ]
    got = {r.doc_id: r for r in scan_licenses(table(spark, texts)).collect()}
    assert [got[i].labels for i in range(7)] == [["bsd"], ["mit"], ["apache"], ["cc-by-nc"], [], [], ["mit"]]
    span = got[0].spans[0]
    assert span.first_word == 400 and span.n_words == len(words(BSD)) and span.share == 1.0
    assert got[1].score > 0.9 and got[4].score == 0.0
    assert [s.first_word for s in got[6].spans if s.share == 1.0] == [i * (len(words(MIT)) + 400) for i in range(40)]


def test_licences_of_an_empty_table(spark):
    assert scan_licenses(spark.createDataFrame([], DOCS)).count() == 0


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, "x") for i, v in enumerate(rows)], "vec_id long, embedding array<float>, n string")


def test_whitening_matches_an_eigendecomposition(spark):
    rng = np.random.default_rng(3)
    rows = (rng.normal(size=(300, 12)) @ rng.normal(size=(12, 12)) + 5000).astype(np.float32).tolist()
    bad = [None, [], [None, *rows[0][1:]], [float("nan"), *rows[0][1:]], [float("-inf"), *rows[0][1:]]]
    got = whiten_embeddings(vectors(spark, [*rows, *[rows[7]] * 100, *bad])).toPandas()
    x = np.floor(np.array(rows, np.float64) * 256).astype(np.int64)
    n, gaps = len(x), len(x) * x - x.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(got) == 4 * 400 and set(got["n"]) == {n} and got["identity_error"].max() < 1e-9
    for k in range(4):
        part = got[got["component"] == k + 1].sort_values("vec_id").head(n)
        assert part["deviation"].tolist() == (gaps * gaps).sum(axis=1).tolist()
        want = gaps / n @ directions[:, -1 - k] / math.sqrt(values[-1 - k])
        assert np.allclose(np.abs(part["whitened"]), np.abs(want), atol=1e-7)
        assert abs(np.corrcoef(part["whitened"], want)[0, 1]) > 1 - 1e-12
        assert np.allclose(part["explained"], values[-1 - k] / values.sum(), rtol=1e-9)


def test_whitening_with_fewer_directions_than_asked_for(spark):
    flat = [[float(i), 2.0 * i, 1.0, float(i % 3)] for i in range(50)]
    model = fit_whitening(whole_vectors(vectors(spark, flat)))
    assert len(model.variances) == 2 and model.identity_error < 1e-6
    assert whiten_embeddings(vectors(spark, [[1.0, 2.0]] * 5)).count() == 0
    assert whiten_embeddings(vectors(spark, [None])).count() == 0


def test_deviations_beyond_64_bits_are_null(spark):
    rows = whiten_embeddings(vectors(spark, [[1e9, 0.0], [0.0, 1.0], [0.0, 0.0], [-1e9, 3.0]])).collect()
    assert {r.vec_id: r.deviation for r in rows}[0] is None


def ranked(texts, queries, k=10):
    """Every document scored against every query."""
    docs = [Counter(words(t)) for _, t in texts]
    n_docs, total = sum(1 for d in docs if d), sum(sum(d.values()) for d in docs)
    df = Counter(w for d in docs for w in d)
    out = {}
    for item, text in queries:
        scores = []
        for (i, _), d in zip(texts, docs, strict=True):
            m = 10 + 90 * sum(d.values()) * n_docs // total
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1))) * (10**9 * d[w] // (1000 * d[w] + 8 * m))
                for w in set(words(text))
                if w in d
            )
            if score:
                scores.append((-score, i is None, i or 0))
        out[item] = [(None if none else i, -s) for s, none, i in sorted(scores)[:k]]
    return out


@pytest.fixture(scope="module")
def topics():
    """Texts about six topics, with words that all share, and queries on them."""
    rng = random.Random(4)
    topics = [[f"t{k}x{i}" for i in range(40)] for k in range(6)]
    common = [f"c{i}" for i in range(30)]
    texts = [" ".join(rng.choices(common, k=rng.randrange(30)) + rng.choices(topics[i % 6], k=rng.randrange(12))) for i in range(600)]
    queries = [(i, " ".join(rng.sample(common, 6) + rng.sample(topics[i % 6], i % 7))) for i in range(20)]
    return [*texts, texts[5], "c1 " * 50_000], [*queries, (30, None), (31, "nothing here"), (32, " ".join(texts[:200]))]


def test_search_matches_brute_force(spark, topics):
    texts, queries = topics
    docs, found = table(spark, texts), {}
    items = spark.createDataFrame([*queries, queries[0]], "item_id long, text string")
    for r in sorted(search_documents(build_search_index(docs), items).collect(), key=lambda r: (r.item_id, r["rank"])):
        found.setdefault(r.item_id, []).append((r.doc_id, r.score))
        assert r["rank"] == len(found[r.item_id])
    want = ranked([(r.doc_id, r.text) for r in docs.collect()], queries)
    assert found == {i: w for i, w in want.items() if w}


def test_search_over_many_segments_and_long_queries(spark, monkeypatch, topics):
    """Segments, groups of terms and ranges of documents far smaller than usual."""
    texts, queries = topics
    batches = table(spark, texts).select("doc_id", "text").toArrow().to_batches()
    monkeypatch.setattr(lexical_search, "SEGMENT_DOCS", 170)
    monkeypatch.setattr(lexical_search, "SIDE_BY_SIDE", 20)
    monkeypatch.setattr(lexical_search, "CELLS", 3_000)
    monkeypatch.setattr(lexical_search, "BLOCK_DOCS", 8)
    segments = list(lexical_search._index(iter(batches)))
    assert len(segments) == 4
    docs = [Counter(words(t)) for b in batches for t in b.column("text").to_pylist()]
    df, n_docs, total = Counter(w for d in docs for w in d), sum(map(bool, docs)), sum(sum(d.values()) for d in docs)
    asked = []
    for i, text in queries:
        hashes = {int(lexical_search.word_hashes([w.encode()])[0]): w for w in set(words(text))}
        weights = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[hashes[h]] + 1))) for h in sorted(hashes)]
        asked.append(lexical_search._Query(i, np.array(sorted(hashes), np.uint64), np.array(weights, np.int64)))
    found = {}
    for batch in lexical_search._search(asked, 10, n_docs, total, iter(segments)):
        for r in batch.to_pylist():
            found.setdefault(r["query"], []).append((r["doc_id"], r["score"]))
    want = ranked([(i, t) for b in batches for i, t in zip(*b.to_pydict().values(), strict=True)], queries)
    assert found == {i: w for i, w in want.items() if w}


def test_search_skips_blocks(spark):
    """Blocks of a frequent term whose documents lack the rare terms of a query stay closed."""
    rng = random.Random(5)
    texts = [" ".join(["all", *rng.choices([f"a{i}" for i in range(50)], k=20)]) for _ in range(3_000)]
    texts[:100] = [f"all rare{i % 3} rare4 {t}" for i, t in enumerate(texts[:100])]
    row = next(lexical_search._index(iter(table(spark, texts).select("doc_id", "text").toArrow().to_batches()))).to_pylist()[0]
    lists = lexical_search._Lists(row)
    terms = np.unique(lexical_search.word_hashes([b"all", b"rare0", b"rare4"]))
    blocks = lexical_search._Blocks(lists, lists.look_up(terms), 10 + 0 * lists.lengths + 90, range(len(lists.ids)))
    opened = []
    scored = blocks._open
    blocks._open = lambda docs, *rest: (opened.append(len(docs)), scored(docs, *rest))
    weights = np.where(terms == lexical_search.word_hashes([b"all"])[0], 1, 5_000)
    blocks.search(np.arange(3), weights, lexical_search._Best(10))
    assert sum(opened) < 1_500


def test_search_without_documents_or_queries(spark):
    none = spark.createDataFrame([], DOCS)
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert search_documents(build_search_index(none), items).count() == 0
    assert search_documents(build_search_index(table(spark, ["a b"])), items.filter("item_id = 2")).count() == 0


@pytest.mark.parametrize("job", [jobs.licenses, jobs.whitened_embeddings, jobs.benchmark_search])
def test_jobs_run_over_tables_with_gaps_and_repeats(spark, odd, job):
    assert job(spark, odd).count() > 0
