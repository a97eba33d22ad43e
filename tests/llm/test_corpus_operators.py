"""Archives, neighbours, mixing and packing, on small rows made up for these tests."""

import gzip
import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stress_signals.llm import mixing, neighbours, packing, queries, warc


def test_archives_round_trip(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u\r\n%", "same"), (2, None, "same"), (3, "v", None), (4, "v", "é🙂\r\n\r\n"), (None, "w", "same")], "page_id long, url string, html string")
    html = {1: "same", 2: "same", 3: "", 4: "é🙂\r\n\r\n", None: "same"}
    path = str(tmp_path / "archive")
    rows = {r.page_id: r for r in warc.archive_pages(pages, path).collect()}
    for page, text in html.items():
        assert (rows[page].payload_bytes, rows[page].payload_digest) == (len(text.encode()), warc.payload_digest(text.encode()))
    assert {p: (r.record_type, r.refers_to) for p, r in rows.items()} == {1: ("revisit", 2), 2: ("response", None), 3: ("response", None), 4: ("response", None), None: ("response", None)}
    found = warc.read_archives(spark, path, payload=False).where("record_type = 'revisit'").collect()
    assert [(r.record_id, r.target_uri) for r in found] == [("<urn:page:1>", "u\r\n%")]
    assert warc.archive_pages(pages.where("false")).count() == 0


def _foreign_record(headers: str, block: bytes) -> bytes:
    return f"WARC/1.0\r\n{headers}\r\ncontent-length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


@pytest.mark.parametrize("packed", [False, True])
def test_archives_of_other_writers(spark, tmp_path, packed):
    # Made up for the test: records as other crawlers write them.
    page = gzip.compress(b"<p>one</p>")
    chunks = f"{len(page):x}\r\n".encode() + page + b"\r\n0\r\n\r\n"
    http = b"HTTP/1.1 200 OK\r\ncontent-encoding: gzip\r\nTransfer-Encoding: chunked\r\n\r\n"
    response = "warc-type: response\r\nWARC-TARGET-URI: http://a.example/%20b?c=%25\r\nContent-Type: application/http; msgtype=response"
    records = [
        _foreign_record("WARC-Type: warcinfo\r\nContent-Type: application/warc-fields", b"software: x\r\n\r\n"),
        _foreign_record(response, http + chunks),
        _foreign_record(response, http + page),
        _foreign_record(response, b"HTTP/1.1 204 No Content\r\n\r\n"),
        _foreign_record("WARC-Type: revisit\r\nWARC-Refers-To:\r\n <urn:x:1>", http),
    ]
    name = "a.warc.gz" if packed else "a.warc"
    (tmp_path / "deep").mkdir()
    (tmp_path / "deep" / name).write_bytes(b"".join(gzip.compress(r) if packed else r for r in records))
    for path in (tmp_path, tmp_path / "deep" / name):
        read = warc.read_archives(spark, str(path))
        bodies = [bytes(r.payload) for r in read.where("record_type = 'response'").collect()]
        assert bodies == [b"<p>one</p>", b"<p>one</p>", b""]
        assert {r.target_uri for r in read.where("record_type = 'response'").collect()} == {"http://a.example/%20b?c=%25"}
        assert [(r.payload, r.refers_to) for r in read.where("record_type = 'revisit'").collect()] == [(None, "<urn:x:1>")]
        assert warc.read_archives(spark, str(path), payload=False).count() == 5


def test_neighbours_recall_and_ties(spark):
    draw = np.random.default_rng(5)
    vectors = draw.normal(size=(6000, 16))
    vectors[7] = vectors[8] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(9000, None), (9100, [0.0] * 16), (9200, [float("nan")] * 16), (9300, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, F.col("vec_id") % 100 == 0).toPandas()
    hits = 0
    for query in range(0, 6000, 100):
        distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(1))
        distance[query] = np.inf
        own = found[found.query_id == query].sort_values("rank")
        assert list(own["rank"]) == list(range(1, 11)) and np.allclose(own.score, distance[own.vec_id])
        hits += len(set(np.lexsort((np.arange(6000), distance))[:10]) & set(own.vec_id))
    assert hits / 600 >= 0.9 and list(found[(found.query_id == 0) & (found["rank"] < 3)].sort_values("rank").vec_id) == [7, 8]
    assert set(found.query_id) == set(range(0, 6000, 100))


def test_many_copies_of_a_vector_give_the_smallest_ids(spark):
    vectors = np.random.default_rng(6).normal(size=(30_000, 4))
    vectors[::3] = vectors[0]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, F.col("vec_id").isin(3, 2997, 29_997)).toPandas().sort_values("rank")
    for query in (3, 2997, 29_997):
        own = found[found.query_id == query]
        assert list(own.vec_id) == [i for i in range(0, 36, 3) if i != query][:10] and (own.score == 0).all()


def test_mix_meets_targets(spark):
    rows = [(i, "w " * (i % 50), "abc"[i % 3] if i % 7 else None) for i in range(3000)] + [(5000, None, "empty")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(docs).toPandas()
    size = {s: sum(i % 50 for i, _, own in rows[:-1] if own == s) for s in ("a", "b", "c", None)}
    # Weights by name, null last: a 3, b 1, c 2, empty 3, null 1.
    level, weights, open_ = None, {"a": 3, "b": 1, "c": 2, None: 1}, {"a", "b", "c", None}
    total, target = 1.5 * sum(size.values()), {}
    while True:
        level = (total - sum(target.values())) / sum(weights[s] for s in open_)
        full = {s for s in open_ if weights[s] * level > 2 * size[s]}
        if not full:
            break
        target |= {s: 2 * size[s] for s in full}
        open_ -= full
    target |= {s: weights[s] * level for s in open_}
    source = {i: s for i, _, s in rows}
    for s in size:
        own = mixed[[source[i] == s for i in mixed.doc_id]]
        assert own.target.iloc[0] == np.float64(own.target.iloc[0]) and abs(own.target.iloc[0] - target[s]) < 1e-6
        assert own.taken.sum() == int(target[s] + 1e-9)
    assert (mixed.taken <= 2 * mixed["size"]).all() and len(mixed) == len(rows)
    assert mixing.mix_sources(docs.where("false")).count() == 0


def test_packing_round_trip(spark):
    texts = {i: "word é " * (37 * i % 900) for i in range(120)} | {500: "<|endoftext|>  a\n\n x", 501: None, 502: ""}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    pieces = packing.pack_documents(docs, queries.vocabulary()).toPandas()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY))
    for doc, own in pieces.sort_values("start").groupby("doc_id"):
        ids = np.array([*tokenizer.encode(texts[doc] or "", add_special_tokens=False).ids, 0], "<u4")
        assert list(own.start) == [0, *own.length.cumsum()[:-1]] and own.length.sum() == len(ids)
        assert all(zlib.crc32(ids[p.start : p.start + p.length].tobytes()) == p.ids_crc32 for p in own.itertuples())
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert list(own.offset) == [0, *own.length.cumsum()[:-1]] and own.length.sum() <= 1024
    assert pieces.length.sum() / pieces.sequence_id.nunique() > 0.95 * 1024
    assert packing.pack_documents(docs.where("false"), queries.vocabulary()).count() == 0
