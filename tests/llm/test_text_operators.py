"""The text operators against brute force and exact round trips.

All texts, ids and labels here are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
import zstandard
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from soundreel.llm import byte_bpe, fingerprints, license_scan, near_dedup, quality, retrieval_packing, token_planes, toxicity, vector_search, warc_revisits
from soundreel.llm.linear_text import held_out
from soundreel.llm.tokens import TextEncoder, default_file, read_definition

WORDS = "river stone lamp Garden quick brown fox jumps over lazy dog été naïve über 42 don't state-of-the-art".split()
ODD = [None, "", " ", "\n\n", "a", "a b", "  two  spaces ", "tab\there\r\n", "<|endoftext|> x", "x\x1cy\x85z", "é é", "日本語 テスト。", "🙂 ok! ok!", "word " * 5000]


def _texts(n: int, seed: int = 1) -> list[str]:
    rng = random.Random(seed)
    return [" ".join(rng.choices(WORDS, k=rng.randint(3, 120))) + rng.choice(["", ".", "!\n"]) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows, random ones, many copies of one text, repeated rows and ids, and clashing column names."""
    texts = ODD + _texts(60) + ["one text that many share " * 8] * 40
    rows = [(i, t, "x", i) for i, t in enumerate(texts)] + [(3, "\n\n", "x", 0), (None, "no id", None, None), (None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, row long").repartition(5).cache()


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def _pairs(docs):
    return [(r["doc_id"], r["text"] or "") for r in docs.collect()]


def _crc(ids) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def _tokenizer():
    return Tokenizer.from_file(default_file("word_bpe_49k.json"))


def test_words_encode_like_whole_texts():
    texts = ODD + _texts(200, 5)
    ids, ends = TextEncoder.of(read_definition(default_file("word_bpe_49k.json"))).encode(pa.array(texts), 2)
    plain = _tokenizer()
    for text, part in zip(texts, np.split(ids, ends[:-1])):
        assert part.tolist() == plain.encode(text or "", add_special_tokens=False).ids + [2]


@pytest.mark.parametrize("bits", [False, True])
def test_planes_return_the_ids(bits, tmp_path, monkeypatch):
    monkeypatch.setattr(token_planes, "BLOCK_IDS", 64)
    ids = np.random.default_rng(0).integers(0, 2**32, 1000, dtype=np.uint32)
    shard = token_planes.ShardWriter(str(tmp_path), bits)
    shard.add(np.array([5, 6]), np.array([300, 700]), ids)
    shard.close()
    reader = token_planes.ShardReader(shard.path)
    assert reader.read(100, 250).tolist() == ids[100:350].tolist()
    assert reader.document_crcs().tolist() == [_crc(ids[:300]), _crc(ids[300:])]


def test_token_planes(spark, docs, empty, tmp_path):
    write = lambda d, name: token_planes.read_documents(token_planes.write_shards(d, str(tmp_path / name), default_file("word_bpe_49k.json"), 2))
    got = sorted((r["start"], r["doc_id"], r["n_tokens"], r["ids_crc32"]) for r in write(docs, "a").collect())
    plain = _tokenizer()
    want = sorted((d is not None, d or 0, len(i), _crc(i)) for d, t in _pairs(docs) for i in [plain.encode(t, add_special_tokens=False).ids + [2]])
    assert sorted((d is not None, d or 0, n, c) for _, d, n, c in got) == want
    assert [s for s, *_ in got] == np.cumsum([0] + [n for _, _, n, _ in got])[:-1].tolist()
    ids = [d for _, d, *_ in got if d is not None]
    assert ids == sorted(ids)
    assert write(empty, "b").count() == 0


def test_byte_bpe_round_trip(docs, empty, tmp_path):
    ranks = default_file("byte_bpe_50k.tiktoken")
    with open(ranks, "rb") as f:
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    plain = tiktoken.Encoding("plain", pat_str=pattern, mergeable_ranks=table, special_tokens={})
    rows = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, ranks, str(tmp_path / "a")), ranks).collect()
    key = lambda r: (r[0] is not None, r[0] or 0, r[1], r[2])
    got = [(r["doc_id"], np.frombuffer(r["ids"], "<u4").tolist(), bytes(r["decoded"])) for r in rows]
    assert sorted(got, key=key) == sorted([(d, plain.encode_ordinary(t), t.encode()) for d, t in _pairs(docs)], key=key)
    assert byte_bpe.encode_texts(empty, ranks, str(tmp_path / "b")).count() == 0


def test_packing_places_every_id_once(docs, empty, tmp_path):
    pack = lambda d, name: retrieval_packing.pack_documents(d, str(tmp_path / name), default_file("word_bpe_49k.json"), 2, window=256).collect()
    rows, plain = pack(docs.filter("doc_id is not null").dropDuplicates(["doc_id"]), "a"), _tokenizer()
    texts = {r["doc_id"]: r["text"] for r in docs.collect() if r["doc_id"] != 3}
    for doc_id, text in texts.items():
        pieces = sorted((r["start"], r["ids"]) for r in rows if r["doc_id"] == doc_id)
        if doc_id is not None:
            assert np.frombuffer(b"".join(p for _, p in pieces), "<u4").tolist() == plain.encode(text or "", add_special_tokens=False).ids + [2]
    windows = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert windows.get(r["sequence_id"], 0) == r["offset"]
        windows[r["sequence_id"]] = r["offset"] + r["length"]
    assert all(n <= 256 and n & (n - 1) == 0 for n in windows.values())
    everything = pack(docs, "b")
    assert sum(r["length"] for r in everything) == sum(len(plain.encode(t, add_special_tokens=False).ids) + 1 for _, t in _pairs(docs))
    assert pack(empty, "c") == []


def test_neighbours_come_by_bm25():
    near, far = np.array([1, 2, 3, 4] * 5, np.uint32), np.array([7, 8, 9, 10] * 5, np.uint32)
    windows = retrieval_packing.pack_shard([near, far, far, near], np.ones(20), 20.0, window=40)
    assert [[d for d, *_ in w] for w in windows] == [[0, 3], [1, 2]]


def _simhash(text: str) -> int:
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
    words = [w for w in __import__("re").split("[\x20\x09-\x0d]+", words) if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_brute_force(docs, empty):
    rows = near_dedup.near_duplicate_components(docs).collect()
    prints = {(d, _simhash(t)) for d, t in _pairs(docs)}
    assert {(r["doc_id"], r["fingerprint"] % 2**64) for r in rows} == prints and len(rows) == docs.count()
    groups = [{p} for p in {f for _, f in prints}]
    for a in {f for _, f in prints}:
        near = [g for g in groups if any((a ^ b).bit_count() <= 3 for b in g)]
        groups = [g for g in groups if g not in near] + [set().union(*near)]
    first = {f: min((d for d, p in prints if p in g and d is not None), default=None) for g in groups for f in g}
    assert all(r["component_id"] == first[r["fingerprint"] % 2**64] for r in rows)
    kept = near_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert near_dedup.drop_near_duplicates(empty).count() == 0


def test_links_at_three_bits_are_found_and_at_four_are_not(spark):
    rng = random.Random(3)
    base = [rng.getrandbits(63) for _ in range(200)]
    flip = lambda x, n: x ^ sum(1 << b for b in rng.sample(range(63), n))
    df = spark.createDataFrame([(x,) for x in {*base, *(flip(x, 3) for x in base[:100]), *(flip(x, 4) for x in base[100:])}], "fingerprint long")
    links = {frozenset(r) for r in near_dedup.fingerprint_links(df).collect()}
    values = [r[0] for r in df.collect()]
    want = {frozenset((a, b)) for a in values for b in values if a < b and (a ^ b).bit_count() <= 3}
    assert links == want and len(want) >= 100
    found = {frozenset((r["query"], r["found"])) for r in fingerprints.within_bits(df, df).collect() if r["query"] != r["found"]}
    assert found == want


def test_document_fingerprints(docs, empty):
    rows = fingerprints.with_next_text(docs).collect()
    order = [(r["doc_id"], r["text"]) for r in rows]
    assert len(order) == docs.count()
    ids = docs.filter("doc_id > 3").orderBy("doc_id").collect()
    follows = {r["doc_id"]: r["next_text"] for r in rows}
    assert all(follows[a["doc_id"]] == (b["text"] or "") for a, b in zip(ids, ids[1:]))
    keyed = docs.withColumn("key", F.monotonically_increasing_id()).checkpoint()
    prints = {}
    for r in fingerprints.text_fingerprints(keyed, ["key"], "text").join(keyed, "key").collect():
        prints.setdefault(r["text"] or "", set()).add(r["fingerprint"])
    assert all(len(p) == 1 for p in prints.values()) and prints[""] == {0}
    assert fingerprints.with_next_text(empty).count() == 0


def test_license_scan(spark, empty):
    mit = license_scan.TEMPLATES["MIT text"]
    texts = ["Some prose.\nreleased under the mit LICENSE\nMore prose.", mit.replace(". ", ".\n"), "Released to the public in May.", None, "", "word " * 3000]
    rows = license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["line"], r["license"]) for r in rows} >= {(0, 2, "MIT notice"), (1, 0, "MIT text")}
    assert {r["doc_id"] for r in rows} == {0, 1} and all(0.8 <= r["dice"] <= 1 for r in rows)
    assert license_scan.scan_licenses(empty).count() == 0


def test_licenses_are_found_across_lines_and_inside_them(spark):
    mit, prose = license_scan.TEMPLATES["MIT text"].split(), "Our river runs past an old stone house.\n" * 30
    wrapped = "\n".join(" * " + " ".join(mit[i : i + 9]) for i in range(0, len(mit), 9))
    notice = "Copyright 2019 X. Released under the MIT License. See LICENSE."
    edited = " ".join(mit[:80] + ["made", "up", "words"] * 8 + mit[80:])
    texts = [prose + wrapped + "\n" + prose, prose + notice, f"{notice}\n{notice}", f"{prose}{edited} {' '.join(mit)}"]
    rows = license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    found = sorted((r["doc_id"], r["line"], r["license"]) for r in rows)
    assert found == [(0, 0, "MIT text"), (1, 31, "MIT notice"), (2, 1, "MIT notice"), (2, 2, "MIT notice"), (3, 31, "MIT text"), (3, 31, "MIT text")]
    assert {r["passage"] for r in rows if r["doc_id"] in (1, 2)} == {"Released under the MIT License."}
    assert [r["passage"] for r in rows if r["doc_id"] == 0] == [wrapped.removeprefix(" * ")]


def test_every_license_is_told_from_the_others(spark):
    wanted = {f"{name} text" for name in ("Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "ISC", "LGPL-2.1", "LGPL-3.0", "MIT", "MPL-2.0")}
    wanted |= {f"{name} header" for name in ("AGPL-3.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0")}
    assert wanted <= set(license_scan.TEMPLATES)
    names = sorted(license_scan.TEMPLATES)
    texts = [(i, f"Copyright Jo Doe\n\n{license_scan.TEMPLATES[name]}\nint main") for i, name in enumerate(names)]
    rows = license_scan.scan_licenses(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sorted((names[r["doc_id"]], r["license"]) for r in rows) == [(name, name) for name in names]


def test_warc_revisits(spark, tmp_path):
    pages = [(i, f"http://example.org/{i}\nx", "same" if i % 3 else f"page {i} é") for i in range(30)] + [(40, None, None), (41, "u", ""), (29, "u", "same"), (None, "u", "same")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    rows = warc_revisits.read_captures(warc_revisits.write_archives(warc_revisits.resolve_revisits(df), str(tmp_path / "a"), "2025-01-01T00:00:00Z")).collect()
    assert len(rows) == len(pages)
    digest = lambda t: base64.b32encode(hashlib.sha1((t or "").encode()).digest()).decode()
    for text in {t or "" for *_, t in pages}:
        same = [r for r in rows if r["payload_digest"] == digest(text)]
        top = max(i for i, _, t in pages if (t or "") == text and i is not None)
        assert [r["page_id"] for r in same if r["record_type"] == "response"] == [top]
        assert all(r["payload_bytes"] == len(text.encode()) and r["refers_to"] == (top if r["record_type"] == "revisit" else None) for r in same)
    nothing = warc_revisits.write_archives(warc_revisits.resolve_revisits(df.limit(0)), str(tmp_path / "b"), "2025-01-01T00:00:00Z")
    assert warc_revisits.read_captures(nothing).count() == 0


def test_damaged_archives_are_not_read_as_whole(spark, tmp_path):
    """The payloads are made up, and changed or cut on purpose."""
    row = {"page_id": 1, "url": "u", "payload": b"a page", "digest": hashlib.sha1(b"a page").hexdigest(), "revisit": False, "refers_to": None, "copy": 1}
    whole = warc_revisits._record(row, "2025-01-01T00:00:00Z")
    changed = warc_revisits._record({**row, "payload": b"a pagf"}, "2025-01-01T00:00:00Z")
    short = zlib.compress(zlib.decompress(whole, 31).replace(b"a page\r\n\r\n", b"a p"), wbits=31)
    for name, data in {"changed": changed, "short": short, "cut": whole + whole[:-12]}.items():
        (tmp_path / name).write_bytes(data)
        with pytest.raises(Exception, match="damaged"):
            warc_revisits.read_captures(spark.createDataFrame([(str(tmp_path / name),)], "path string")).collect()


def test_vector_search_recall_ties_and_odd_vectors(spark, tmp_path):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(1500, 16)) * rng.uniform(0.2, 3, (1500, 1))
    x[1000:1200] = x[1000]  # one vector many times
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(9000, None), (9020, [0.0] * 16), (9040, [float("nan")] * 16), (9060, [1.0, None] * 8), (9080, [1.0])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = {}
    for r in vector_search.nearest_neighbours(df, "vec_id % 20 = 0", str(tmp_path / "a")).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    hits = 0
    for q in range(0, 1500, 20):
        scores = (x * x[q]).sum(1)
        best = [i for i in np.lexsort((np.arange(1500), -scores)) if i != q][:20]
        hits += len({i for i, _ in found[q]} & set(best))
        assert len(found[q]) == 20 and found[q] == sorted(found[q], key=lambda p: (-p[1], p[0]))
    assert len(found) == 75 and hits / 1500 >= 0.9
    few = vector_search.nearest_neighbours(df.filter("vec_id < 5"), "vec_id = 0", str(tmp_path / "b")).collect()
    assert sorted(r["vec_id"] for r in few) == [1, 2, 3, 4]
    assert vector_search.nearest_neighbours(df.limit(0), "true", str(tmp_path / "c")).count() == 0


def _accuracy(rows, label):
    known = [(r["predicted"], r[label]) for r in rows if r[label] is not None and r["held_out"]]
    return np.mean([p == y for p, y in known])


def test_classifiers_on_held_out_documents(spark, sf001):
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    good = quality.quality_of_documents(spark, sf001).join(labels, "doc_id").collect()
    assert _accuracy(good, "quality") >= 0.95
    toxic = toxicity.toxicity_of_documents(spark, sf001).join(labels, "doc_id").collect()
    flagged = lambda label: np.mean([r["predicted"] for r in toxic if r["toxic"] == label and r["held_out"]])
    assert flagged(1) >= 0.5 and flagged(0) <= 0.1  # most documents are harmless, so accuracy alone says little


@pytest.mark.parametrize("offset", range(4))
def test_few_labels_still_tell_good_texts_from_bad(spark, offset):
    """Ten labelled texts of each class; ids differ from run to run, and so do the rows set aside."""
    ids = [i for i in range(offset * 1000, offset * 1000 + 60) if zlib.crc32(str(i).encode()) % 4 != 2][:20]
    text = lambda i, good: ("a calm river runs past the old mill " if good else "buy cheap pills click here now ") * 3 + str(i)
    df = spark.createDataFrame([(i, text(i, n % 2)) for n, i in enumerate(ids)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, n % 2) for n, i in enumerate(ids)], "doc_id long, quality int")
    scores = {r["row"]["doc_id"]: r["score"] for r in quality.score_quality(df, labels).collect()}
    assert min(scores[i] for i in ids[1::2]) > max(scores[i] for i in ids[::2])


def test_texts_are_shuffled_once(spark, docs):
    pages = docs.select(F.col("doc_id").alias("page_id"), F.lit("u").alias("url"), F.col("text").alias("html"))
    for plan, column in ((warc_revisits.resolve_revisits(pages), "payload"), (near_dedup.drop_near_duplicates(docs), "row")):
        physical = plan._jdf.queryExecution().executedPlan().toString()
        exchanges = [line for line in physical.split("Exchange hashpartitioning(")[1:] if re.search(rf"^[^\n]*\n[^\n]*\b{column}#", line)]
        assert len(exchanges) == 1


def test_deduplication_keeps_columns_of_any_name(spark):
    rows = [(1, "one two three four", 1, 2, "x"), (1, "one two three four", 1, 2, "x"), (2, "one two three four", 3, 4, "y")]
    df = spark.createDataFrame(rows, "doc_id long, text string, _hash long, copy int, key string")
    assert [tuple(r) for r in near_dedup.drop_near_duplicates(df).collect()] == rows[:1]


def test_classifiers_on_odd_rows(spark, docs, empty):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality.keep_good_documents(docs, none).count() == docs.count()
    assert toxicity.drop_toxic_documents(docs, none).columns == docs.columns
    rows = [(i, i % 2, i % 2) for i in range(len(ODD) + 60)] + [(None, 1, 1), (2, None, None), (4, 0, 1)]
    labels = spark.createDataFrame(rows, "doc_id long, quality int, toxic int")
    for scored in (quality.score_quality(docs.select("doc_id", "text"), labels), toxicity.score_toxicity(docs.select("doc_id", "text"), labels)):
        scores = [r["score"] for r in scored.collect()]
        assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores)
    assert quality.keep_good_documents(empty, labels).count() == toxicity.drop_toxic_documents(empty, labels).count() == 0


def test_classifiers_read_words_after_any_character():
    plain = toxicity.words_and_stems(pa.array(["you utter fool"]))[0].tolist()
    odd = ["you\nutter\nfool", "you\tutter\tfool", "\"you (utter [fool", "you-utter-fool", "\u201cyou\u201d\u00a0utter\u2014fool!", "1you 2utter, 'fool'"]
    features, ends = toxicity.words_and_stems(pa.array(odd))
    assert all(part.tolist() == plain for part in np.split(features, ends[:-1]))
    words = {quality.hash_text(w) for w in ("you", "utter", "fool")}
    features, ends = quality.word_ngrams(pa.array(odd))
    assert all(words <= set(part.tolist()) for part in np.split(features, ends[:-1]))


def test_unlabelled_risk_finds_the_toxic_word():
    rng = np.random.default_rng(2)
    texts = [np.unique(np.append(rng.integers(100, 900, 20), [7] if toxic else [])).astype(int) for toxic in [1] * 60 + [1] * 20 + [0] * 180]
    weights, bias = toxicity.fit_positive_unlabelled(texts, np.array([1] * 60 + [0] * 200), prior=0.1)
    assert weights[7] + bias > 0 > bias


def test_rare_toxic_words_count_among_many_labels():
    rng = np.random.default_rng(4)
    telling = [[7]] * 1990 + [[8]] * 10 + [[7]] * 597 + [[8]] * 3 + [[]] * 5400
    texts = [np.unique(np.append(rng.integers(100, 900, 20), word)).astype(int) for word in telling]
    weights, bias = toxicity.fit_positive_unlabelled(texts, np.array([1] * 2000 + [0] * 6000), prior=0.1)
    assert weights[8] + bias > np.log(toxicity.THRESHOLD / (1 - toxicity.THRESHOLD)) > bias


def test_held_out_rows_follow_the_checksum(spark):
    rows = spark.range(50).select("id", held_out(F.col("id")).alias("h")).collect()
    assert all(r["h"] == (zlib.crc32(str(r["id"]).encode()) % 4 == 2) for r in rows)


def test_texts_with_rare_tokens_in_common_are_packed_from_one_shard():
    """Every text has the frequent ids 0 to 49; pairs share rare ones and must lie side by side more often than not."""
    rng = np.random.default_rng(6)
    rare = [rng.integers(5_000, 40_000, 12) for _ in range(300)]
    docs = [np.concatenate([np.arange(50), rare[i // 2], rng.integers(5_000, 40_000, 2)]) for i in range(600)]
    keys = retrieval_packing.rare_id_keys(40_000)
    order = sorted(range(600), key=lambda i: tuple(key[docs[i]].min() for key in keys))
    place = np.argsort(order)
    assert np.mean(np.abs(place[::2] - place[1::2]) == 1) > 0.6


def test_document_frequencies_count_each_document_once(spark):
    docs = [[5, 5, 5, 2], [2], [7, 2, 7], [0, 5]]
    pack = zstandard.ZstdCompressor().compress
    df = spark.createDataFrame([(pack(np.array(d, np.uint32).tobytes()),) for d in docs], "ids binary")
    assert retrieval_packing.document_frequencies(df).tolist() == [1, 0, 3, 0, 0, 2, 0, 1]


def test_bm25_matches_its_formula():
    rng = np.random.default_rng(8)
    docs = [rng.integers(0, 30, rng.integers(1, 60)).astype(np.uint32) for _ in range(40)]
    idf, mean = rng.uniform(0.1, 3, 30), 30.0
    index = retrieval_packing.Bm25Index(docs, idf, mean)
    for query in docs[:10]:
        want = [sum(idf[t] * (n := np.sum(d == t)) * 2.2 / (n + 1.2 * (0.25 + 0.75 * len(d) / mean)) for t in set(query.tolist())) for d in docs]
        assert np.allclose(index.scores(query), want)

def test_list_scan_keeps_the_best_of_repeated_ids_and_what_beats_the_bound():
    rng = np.random.default_rng(8)
    x, q = rng.normal(size=(700, 20)), rng.normal(size=(30, 20))
    ids, query_ids = rng.integers(0, 400, 700), np.arange(30)
    least = np.where(query_ids % 2, -np.inf, 4.0)
    space = vector_search.Space(20, np.sqrt((x**2).sum(1).max()))
    query, near, scores = vector_search.scan_list(ids, x, q, query_ids, least, space, 5)
    right = 0
    for i in range(30):
        best = {}
        for vec_id, score in zip(ids.tolist(), x @ q[i]):
            if vec_id != i and score >= least[i]:
                best[vec_id] = max(score, best.get(vec_id, score))
        want = sorted(best.items(), key=lambda p: (-p[1], p[0]))[:5]
        got = dict(zip(near[query == i].tolist(), scores[query == i]))
        assert len(got) == np.sum(query == i)
        right += sum(got.get(vec_id) == pytest.approx(score) for vec_id, score in want) / len(want)
    assert right / 30 > 0.95
