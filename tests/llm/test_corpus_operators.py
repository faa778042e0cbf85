"""Text operators against brute force on small tables made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import io
import os
import random
import re
import zipfile
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from keelson.llm import jobs
from keelson.llm import training_order as order
from keelson.llm import web_archives as archives
from keelson.llm.compression_bands import judge_compression
from keelson.llm.decontamination import build_index, find_passages
from keelson.llm.encoding import ChunkEncoder, decode_tokens, encode_texts
from keelson.llm.jobs import vocabulary
from keelson.llm.near_duplicates import link_near_duplicates, shingle_set, similar
from keelson.llm.repeated_passages import remove_repeated_passages

DOCS = "doc_id long, text string, n_words string, band string, rest string"


def _docs(spark, texts, first=1):
    """Documents with columns whose names operators use themselves, plus rows without id or text."""
    rows = [(i + first, t, "x", "y", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, None, None, None, None), (None, "lost", "x", "y", "z")], DOCS)


def _prose(rng, n, size=4000):
    return " ".join(f"w{rng.randrange(size)}" for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    base = _prose(rng, 300)
    words = base.split()
    near = [" ".join([*words[:i], "new", *words[i + 1 :]]) for i in range(0, 60, 7)]
    shared = _prose(rng, 60)
    mixed = [f"{_prose(rng, 80)} {shared}\n{_prose(rng, 50)}" for _ in range(4)]
    return [base, base, *near, *mixed, "", " \t ", "one two", "One two", "a b c d e " * 30, _prose(rng, 20_000)]


def test_near_duplicates_match_brute_force(spark, texts):
    got = {r.doc_id: r for r in link_near_duplicates(_docs(spark, texts)).collect() if r.doc_id is not None}
    sets = {i + 1: shingle_set(t.encode()) for i, t in enumerate(texts)}
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if similar(sets[a], sets[b], 85):
                    component[a] = component[b] = min(component[a], component[b])
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {
        i: (len(sets[i]), component[i], component[i] == i) for i in sets
    }


def test_near_duplicates_find_a_link_among_many_that_just_fail(spark):
    """In each family two texts share 85.1%, and each of them 84.6% with 40 others."""
    rng = random.Random(8)

    def edited(words, places):
        return " ".join(f"new{rng.randrange(10**9)}" if i in places else w for i, w in enumerate(words))

    others = [i for i in range(10, 355, 5) if all(abs(i - p) >= 5 for p in (60, 64, 160, 210, 260, 310))]
    copies = []
    for _ in range(8):
        words = _prose(rng, 364, 10**6).split()
        copies += [edited(words, {60, 160, 260}), edited(words, {64, 210, 310})]
        copies += [edited(words, set(rng.sample(others, 3))) for _ in range(40)]
    sets = [shingle_set(t.encode()) for t in copies]
    for at in range(0, len(sets), 42):
        assert similar(sets[at], sets[at + 1], 85)
        assert not any(similar(a, b, 85) for a in sets[at : at + 2] for b in sets[at + 2 : at + 42])
    component = {r.doc_id: r.component_id for r in link_near_duplicates(_docs(spark, copies)).collect()}
    pairs = range(1, len(copies), 42)
    assert [(component[i], component[i + 1]) for i in pairs] == [(i, i) for i in pairs]


def test_repeated_passages_match_brute_force(spark, texts):
    width = 35
    split = [re.findall(r"[^\x20\x09-\x0D]+", t) for t in texts]
    seen = Counter(tuple(w[i : i + width]) for w in split for i in range(len(w) - width + 1))
    expected = {}
    for doc, words in enumerate(split, 1):
        gone = {j for i in range(len(words) - width + 1) if seen[tuple(words[i : i + width])] > 1 for j in range(i, i + width)}
        expected[doc] = (len(words), len(gone), [w for j, w in enumerate(words) if j not in gone])
    rows = remove_repeated_passages(_docs(spark, texts).select("doc_id", "text")).collect()
    assert len(rows) == len(texts) + 2
    assert {r.doc_id: (r.n_words, r.n_removed, r.text.split()) for r in rows if r.doc_id} == expected
    assert sorted(str(r.text) for r in rows if r.doc_id is None) == ["None", "lost"]


def test_benchmark_passages_match_brute_force(spark, texts):
    items = [(1, " ".join(texts[0].split()[40:55]).upper()), (2, "One, TWO!"), (3, None), (4, "not there at all"), (2, "one two")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: r for r in find_passages(build_index(_docs(spark, texts)), benchmark).collect() if r.doc_id}
    assert found[1].n_hit == 15 and list(found[1]["items"]) == [1]
    two = texts.index("one two") + 1
    assert found[two].n_hit == 2 and list(found[two]["items"]) == [2]
    assert found[len(texts)].n_hit == 0 and found[len(texts)].n_words == 20_000


def test_proximity_finds_a_passage_with_a_word_put_in(spark):
    words = [f"q{i}" for i in range(10)]
    docs = spark.createDataFrame([(1, " ".join([*words[:5], "more", *words[5:]]))], "doc_id long, text string")
    item = spark.createDataFrame([(7, " ".join(words))], "item_id long, text string")
    row = find_passages(build_index(docs), item, slop=2).first()
    assert (row.n_hit, list(row["items"]), list(row.near_items)) == (0, [], [7])


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert link_near_duplicates(docs).count() == 0
    assert remove_repeated_passages(docs).count() == 0
    assert find_passages(build_index(docs), benchmark).count() == 0
    assert judge_compression(docs).count() == 0
    assert encode_texts(docs, vocabulary()).count() == 0
    assert order.write_training_order(docs.select("doc_id", F.encode("text", "utf-8").alias("tokens")), 1).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert archives.read_archives(archives.write_archives(pages)).count() == 0


def test_chunked_encoding_equals_the_library(monkeypatch):
    from tokenizers import Tokenizer

    from keelson.llm import encoding

    monkeypatch.setattr(encoding, "MEAN_CHUNK_BYTES", 12)
    rng = random.Random(3)
    parts = [" ", "  ", "\n", "\t", "don't", " we'll", "word", "é", "本", "9", "_", "<|endoftext|>", "<|endof", "　", "\x1c", " x"]
    made_up = ["".join(rng.choice(parts) for _ in range(rng.randrange(60))) for _ in range(3000)]
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoder = ChunkEncoder(vocabulary())
    for text, expected in zip(made_up, library.encode_batch(made_up, add_special_tokens=False), strict=True):
        assert encoder.encode(text).tolist() == expected.ids


def test_very_long_white_space_is_encoded_as_by_the_library():
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoder = ChunkEncoder(vocabulary())
    for space in (" ", "\n", " \n"):
        run = space * 1_000_000
        for text in (run, f"ab{run}cd", f"ab {run}<|endoftext|>{run}\tcd"):
            assert encoder.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


def _sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def documents(spark, odd):
    """A table with nulls and repeated rows."""
    return [(r.doc_id, r.text or "") for r in spark.read.parquet(f"{odd}/documents.parquet").collect()]


def test_digests_of_token_ids_and_decoded_texts(spark, odd, documents):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    library.no_truncation(), library.no_padding()
    ids = [(i, library.encode(text, add_special_tokens=False).ids) for i, text in documents]
    want = Counter((i, len(t), _sha256(",".join(map(str, t))), _sha256(library.decode(t, skip_special_tokens=False))) for i, t in ids)
    assert Counter(tuple(r)[:4] for r in jobs.token_round_trip(spark, odd).collect()) == want


def _near(passage, words, slop):
    """Whether all words of a passage but one stand near their places, by trying every place."""
    for start in range(-slop - len(passage), len(words) + slop):
        places = (words[max(0, start + k - slop) : max(0, start + k + slop + 1)] for k in range(len(passage)))
        if sum(w not in near for w, near in zip(passage, places, strict=True)) < 2:
            return True
    return False


def test_phrase_and_proximity_matches_equal_brute_force_for_any_partitioning(spark):
    rng = random.Random(11)
    items = [_prose(rng, n, 30).split() for n in (10, 14, 4, 25)]
    texts = []
    for _ in range(60):
        words = list(rng.choice(items))
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(words))
            words[at : at + rng.randrange(2)] = [f"w{rng.randrange(40)}"] * rng.randrange(3) or ["new"]
        texts.append(" ".join([*_prose(rng, rng.randrange(9), 30).split(), *words, *_prose(rng, rng.randrange(9), 30).split()]))
    want = {}
    for i, text in enumerate(texts):
        words, hit, exact, near = text.split(), set(), [], []
        for item, own in enumerate(items):
            size = min(10, len(own))
            passages = [own[k : k + size] for k in range(len(own) - size + 1)]
            starts = [s for s in range(len(words)) if words[s : s + size] in passages]
            hit.update(s + k for s in starts for k in range(size))
            if starts:
                exact.append(item)
            elif size == 10 and any(_near(p, words, 2) for p in passages):
                near.append(item)
        want[i] = (len(words), len(hit), exact, near)
    assert any(w[2] for w in want.values()) and any(w[3] for w in want.values()) and any(not w[2] + w[3] for w in want.values())
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    for parts in (1, 7):
        found = find_passages(build_index(docs.repartition(parts)), benchmark, slop=2).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, list(r["items"]), list(r.near_items)) for r in found} == want


def test_digests_of_texts_without_repeated_passages(spark, odd, documents):
    split = [re.findall(r"[^\x20\x09-\x0D]+", t) for _, t in documents]
    seen = Counter(tuple(w[i : i + 35]) for w in split for i in range(len(w) - 34))
    want = Counter()
    for (doc, _), words in zip(documents, split, strict=True):
        gone = {j for i in range(len(words) - 34) if seen[tuple(words[i : i + 35])] > 1 for j in range(i, i + 35)}
        want[doc, len(words), len(gone), _sha256(" ".join(w for j, w in enumerate(words) if j not in gone))] += 1
    assert Counter(tuple(r)[:4] for r in jobs.repeated_passages(spark, odd).collect()) == want


def test_digests_of_benchmark_items_in_documents(spark, odd, documents):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def words(text):
        return word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows: dict = {}
    for r in spark.read.parquet(f"{odd}/benchmark.parquet").collect():
        item = words(r.text)
        for i in range(max(len(item) - 9, min(len(item), 1))):
            windows.setdefault(tuple(item[i : i + 10]), set()).add(r.item_id)
    sizes, want = {len(w) for w in windows}, Counter()
    for doc, text in documents:
        found, hit, items = words(text), set(), set()
        for size in sizes:
            for i in range(len(found) - size + 1):
                if (of := windows.get(tuple(found[i : i + size]))) is not None:
                    hit.update(range(i, i + size)), items.update(of - {None})
        want[doc, len(found), len(hit), len(items), _sha256(",".join(sorted(map(str, items)))), bool(hit)] += 1
    assert sum(n for (*_, hit), n in want.items() if hit)
    assert Counter(tuple(r)[:6] for r in jobs.benchmark_leaks(spark, odd).collect()) == want


def test_encoded_tables_decode_to_their_texts(spark, texts):
    encoded = encode_texts(_docs(spark, texts), vocabulary())
    rows = decode_tokens(encoded, vocabulary()).collect()
    assert len(rows) == len(texts) + 2 and all(r.decoded == (r.text or "") for r in rows)


def test_compression_bands_keep_prose_only(spark):
    rng = random.Random(1)
    prose = "\n".join(" ".join("".join(rng.choice("etaoinshrdlu") for _ in range(rng.randrange(2, 8))) for _ in range(12)) for _ in range(20))
    loop = " ".join(f"item{i % 90} is sold" for i in range(2000))
    rows = {r.doc_id: r for r in judge_compression(_docs(spark, [prose, loop, "short #1", f"{prose}\n{prose}"])).collect()}
    assert (rows[1].n_words, rows[1].base_failed, rows[1].kept) == (240, False, True)
    assert not rows[2].kept and rows[3].base_failed and rows[3].n_symbols == 1 and rows[3].word_chars == 7
    assert rows[4].n_dup_lines == 20 and rows[4].n_repeat_words == 480 and rows[4].base_failed


def test_compression_bands_reject_half_base64(spark):
    """Texts and random bytes are made up for the test."""
    rng = random.Random(2)
    words = ["".join(rng.choice("eeetaoinshrdlu") for _ in range(rng.randrange(2, 9))) for _ in range(900)]
    prose = "\n".join(" ".join(words[int(900 * rng.random() ** 2)] for _ in range(12)) for _ in range(400))
    junk = base64.encodebytes(rng.randbytes(20_000)).decode()
    texts = [prose[:4096], prose[:8192], prose[:20_000], prose[:4096] + junk[:4096], prose[:10_000] + junk[:10_000], junk[:4096]]
    rows = {r.doc_id: r for r in judge_compression(_docs(spark, texts)).collect()}
    assert not any(rows[i].base_failed for i in range(1, 7))
    assert [rows[i].kept for i in range(1, 7)] == [True, True, True, False, False, False]


def test_training_order_of_documents_holds_their_token_ids(spark, sf0001):
    rows = sorted((r for r in jobs.training_order(spark, sf0001).collect() if r.doc_id is not None), key=lambda r: (r.doc_id, r.part))
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").filter("doc_id is not null").select("doc_id", "text").collect()
    encoder, once = ChunkEncoder(vocabulary()), Counter(d.doc_id for d in docs)
    expected = {d.doc_id: [*encoder.encode(d.text or "").tolist(), 50256] for d in docs if once[d.doc_id] == 1}
    found: dict = {}
    for r in rows:
        found.setdefault(r.doc_id, []).extend(order.read_sequences(r.shard, r.offset, 1)[0][: r.n_tokens].tolist())
    assert expected and {i: found[i] for i in expected} == expected


def test_training_order_is_a_permutation_and_reads_back(spark, texts):
    for n in (1, 2, 5, 1000):
        assert sorted(order.permute(np.arange(n), n, 9).tolist()) == list(range(n))
    docs = _docs(spark, texts).select("doc_id", F.concat(F.coalesce(F.encode("text", "utf-8"), F.lit(b"")), F.lit(b"\xff")).alias("tokens"))
    rows = sorted(order.write_training_order(docs, 4, token_bytes=1, length=64).collect(), key=lambda r: r.slot)
    assert [r.slot for r in rows] == list(range(len(rows)))
    again = sorted(order.write_training_order(docs.repartition(5), 4, token_bytes=1, length=64).collect(), key=lambda r: r.slot)
    assert [(r.doc_id, r.part) for r in rows] == [(r.doc_id, r.part) for r in again]
    found: dict = {}
    for r in sorted((r for r in rows if r.doc_id), key=lambda r: (r.doc_id, r.part)):
        found[r.doc_id] = found.get(r.doc_id, b"") + order.read_sequences(r.shard, r.offset, 1, 1, 64)[0][: r.n_tokens].tobytes()
    assert found == {i + 1: t.encode() + b"\xff" for i, t in enumerate(texts)}


def test_archives_hold_every_page_and_share_payloads(spark):
    long, other = "<p>" + "é" * 600, "<p>" + "b" * 2000
    rows = [(1, "http://a/ b", long), (2, None, long), (5, "http://c", long), (3, "u", other), (4, "v", "short"), (6, "w", "short"), (7, "x", None), (None, "y", other)]
    packages = archives.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"))
    got = {r.page_id: r for r in archives.read_archives(packages).collect()}
    assert {i: r.refers_to for i, r in got.items()} == {1: 5, 2: 5, 5: None, 3: None, 4: None, 6: None, 7: None, None: 3}
    for i, _, html in rows:
        payload = (html or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
    path = archives.file_system(packages.first()[0])[1]
    assert zipfile.ZipFile(path).testzip() is None


def test_zip_directories_of_other_writers(tmp_path):
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as z:
        z.writestr("a.txt", b"stored")
        z.writestr("b.txt", b"packed" * 9, zipfile.ZIP_DEFLATED)
        z.comment = b"a comment"
    (tmp_path / "x.zip").write_bytes(data.getvalue())
    reader = archives.RangeReader(str(tmp_path / "x.zip"))
    members = archives.stored_members(reader)
    assert list(members) == ["a.txt"] and reader.read(members["a.txt"].at, members["a.txt"].size) == b"stored"
