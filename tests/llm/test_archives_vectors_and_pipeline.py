"""Web archives, vector search, components and the corpus pipeline."""

import gzip
import hashlib
import random
from pathlib import Path

import numpy as np
import pytest

import corpus_pipeline
from monsoon.llm import collision_search, web_archive
from monsoon.operators.components import connected_components
from monsoon.session import run_dir


def pages(spark):
    """Made-up pages: a shared payload, one that looks like a record, nulls and odd urls."""
    big = "<p>" + "é" * 600 + "</p>"
    tricky = "x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" * 40
    rows = [(1, "http://a", big), (2, None, big), (3, "http://b\r\nX: y", tricky), (4, "", None), (5, "u", "short"), (6, "u", "short"), (7, "z", big)]
    return spark.createDataFrame(rows, "page_id long, url string, html string"), rows


def test_archives_give_every_page_back(spark):
    df, rows = pages(spark)
    path = run_dir(spark, "test-archive")
    web_archive.write_archives(df, path)
    got = {r.page_id: r for r in web_archive.read_archives(spark, path).collect()}
    assert set(got) == {r[0] for r in rows}
    for i, _, html in rows:
        data = (html or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
    assert {i: (r.record_type, r.refers_to) for i, r in got.items() if r.record_type != "response"} == {1: ("revisit", 7), 2: ("revisit", 7)}


def test_damage_to_a_written_archive_costs_one_record(spark):
    path = run_dir(spark, "test-archive")
    long = spark.range(40).selectExpr("id as page_id", "'http://a' as url", "repeat(sha2(string(id), 256), 40) as html")
    huge = spark.sql("select 40L as page_id, 'http://b' as url, repeat('0123456789abcdef', 1100000) as html")
    web_archive.write_archives(long.union(huge).coalesce(1), path)
    files = [p.read_bytes() for p in Path(path.removeprefix("file:")).glob("part-*")]
    assert sum(gzip.decompress(data).count(b"WARC-Type: response") for data in files) == 41
    data = bytearray(max(files, key=len))
    whole = [x for x in web_archive.salvage(bytes(data)) if x[2]]
    start, end = whole[3][:2]
    data[(start + end) // 2] ^= 0xFF  # the archive is damaged on purpose
    found = [h and h["warc-record-id"] for _, _, h, _ in web_archive.salvage(bytes(data))]
    assert found == [None if i == 3 else h["warc-record-id"] for i, (_, _, h, _) in enumerate(whole)]
    assert len(found) > 5


def record(number: int, payload: bytes) -> bytes:
    body = b"HTTP/1.1 200 OK\r\n\r\n" + payload
    digest = hashlib.sha1(payload).hexdigest().encode()
    head = b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:%d>\r\nWARC-Payload-Digest: sha1:%s\r\nContent-Length: %d\r\n\r\n"
    return head % (number, digest, len(body)) + body + b"\r\n\r\n"


@pytest.mark.parametrize("packed", [False, True])
def test_salvage_skips_damage_and_reports_it(packed):
    # the archive is damaged on purpose: junk in front, a broken record, a cut end
    records = [record(i, b"payload %d " % i * 50) for i in range(4)]
    parts = [gzip.compress(r) if packed else r for r in records]
    broken = bytearray(parts[1])
    broken[len(broken) // 2] ^= 0xFF
    data = parts[0] + bytes(broken) + parts[2] + parts[3][:-20]
    found = list(web_archive.salvage(data))
    assert [h and h["warc-record-id"] for _, _, h, _ in found] == ["<urn:page:0>", None, "<urn:page:2>", None]
    assert [x[:2] for x in found] == [
        (0, len(parts[0])),
        (len(parts[0]), len(parts[0]) + len(broken)),
        (len(parts[0]) + len(broken), len(data) - len(parts[3]) + 20),
        (len(data) - len(parts[3]) + 20, len(data)),
    ]


def test_records_before_the_damage_in_a_member_are_read():
    # many records in one member that is cut off on purpose
    data = gzip.compress(b"".join(record(i, random.Random(i).randbytes(3000)) for i in range(20)))[:-9000]
    found = [h and h["warc-record-id"] for _, _, h, _ in web_archive.salvage(data)]
    assert found[:15] == [f"<urn:page:{i}>" for i in range(15)] and found[-1] is None


def test_nearest_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((1500, 24))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(2000, None), (2001, []), (2002, [0.0] * 24), (2003, [1.0] * 23 + [None]), (2004, [float("nan")] * 24), (2005, [1.0, 2.0]), (2006, vectors[0].tolist())]
    df = spark.createDataFrame(rows, "id long, vector array<double>")
    got = collision_search.nearest_vectors(df, df.where("id % 50 = 0 or id > 1999"), k=10).collect()
    found: dict[int, list] = {}
    for r in sorted(got, key=lambda r: (r.query_id, r["rank"])):
        found.setdefault(r.query_id, []).append((r.id, r.score))
    assert set(found) == {*range(0, 1500, 50), 2006}
    hits = []
    for q in range(50, 1500, 50):
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        hits.append(len({i for i, _ in found[q]} & set(np.argsort(-scores)[:10])) / 10)
        assert found[q] == sorted(found[q], key=lambda x: (-x[1], x[0])) and len(found[q]) == 10
    assert np.mean(hits) >= 0.9
    assert [x for x in found[0] if x[0] != 2006][:9] == [x for x in found[2006] if x[0] != 0][:9]  # equal vectors


def test_components_of_random_graphs(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)] + [(i, i + 1) for i in range(400, 440)] + [(None, 1), (5, 5)]
    label = {i: i for i in range(441)}
    for _ in range(50):
        for a, b in edges[:-2]:
            label[a] = label[b] = min(label[a], label[b])
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: c for i, c in label.items() if c != i}


def test_tokens_come_with_the_hash_of_their_text(spark):
    docs = spark.createDataFrame([(1, "The rain came late."), (2, "")], "doc_id long, text string")
    got = {r.doc_id: r.decoded_sha256 for r in corpus_pipeline.tokens(spark, docs, "").collect()}
    assert got == {i: hashlib.sha256(text.encode()).hexdigest() for i, text in docs.collect()}


def test_pipeline_stages_keep_columns(spark, sf_tiny):
    docs = spark.read.parquet(f"{sf_tiny}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf_tiny)
        path = run_dir(spark, "test-stage")
        docs.write.parquet(path)
        docs = spark.read.parquet(path)
        counts.append(docs.count())
        if stage is not corpus_pipeline.tokens:
            assert docs.columns == columns
    assert counts == sorted(counts, reverse=True) and 0 < counts[-1] < counts[0]
    assert corpus_pipeline.run(spark, sf_tiny).count() == counts[-1]


def test_archives_are_closed_by_bytes(spark):
    df, _ = pages(spark)
    path = run_dir(spark, "test-archive")
    clashing = df.coalesce(1).selectExpr("*", "'x' as record", "'y' as digest", "'z' as kept", "0 as length")
    web_archive.write_archives(clashing, path, file_bytes=300)
    assert len(list(Path(path.removeprefix("file:")).glob("part-*"))) > 2
    assert web_archive.read_archives(spark, path).count() == df.count()


def test_an_empty_table_gives_archives_without_records(spark):
    path = run_dir(spark, "test-archive")
    web_archive.write_archives(pages(spark)[0].where("false"), path)
    assert web_archive.read_archives(spark, path).count() == 0
