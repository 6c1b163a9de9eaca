"""Operators on vectors, pages and URL lists; all rows are made up for the test."""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from tagloom.llm import archives, pivots, url_lists


def test_vector_links_equal_brute_force(spark):
    draw = np.random.default_rng(5)
    x = draw.normal(size=(300, 16))
    x[100:200] = x[:100] + draw.normal(size=(100, 16)) * 0.2
    x[200:220] = x[0]
    rows = [(k, v.tolist(), k % 3 and 1) for k, v in enumerate(x)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, x[0].tolist(), None), (904, [], 1)]
    found = {r["id"]: r for r in pivots.near_vectors(
        spark.createDataFrame(rows + odd, "i long, v array<double>, l int"), "i", "v", "l").collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows])
    links = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(links, False)
    assert sum(found[k]["n_links"] for k in range(300)) >= 0.9 * links.sum()
    assert all(found[k]["n_links"] <= links[k].sum() for k in range(300))
    assert all(found[k]["n_links"] == 0 and found[k]["component_id"] == k for k in range(900, 905))


@pytest.mark.parametrize("n", [12_000, 310_000])
def test_large_groups_of_near_copies_keep_their_links(spark, n):
    draw = np.random.default_rng(7)
    x = draw.normal(size=(n, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    x[:n // 3] = 0.96 ** 0.5 * x[-1] + 0.04 ** 0.5 * x[:n // 3]
    x = x.astype(np.float32)
    rows = pa.table({"i": np.arange(n), "v": pa.FixedSizeListArray.from_arrays(x.ravel(), 64).cast(pa.list_(pa.float32())),
                     "l": np.zeros(n, np.int64)})
    found = pivots.near_vectors(spark.createDataFrame(rows), "i", "v", "l") \
        .where(f"id < {n // 3}").orderBy("id").toPandas()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit[:n // 3:n // 300] @ unit.T >= 0.93).sum(axis=1) - 1
    assert found["n_links"][::n // 300].sum() >= 0.99 * links.sum()
    assert (found["component_id"] == 0).all()


def test_archives_round_trip(spark, tmp_path):
    pages = [(1, "http://a.org/é x", "<p>é</p>" * 50), (2, None, None), (3, "u", "<p>é</p>" * 50), (4, "u", "")]
    pages = spark.createDataFrame(pages + [(k, "u", f"<p>page {k}</p>" * 40) for k in range(5, 200)],
                                  "page_id long, url string, html string")
    paths = archives.write_archives(pages, archives.find_revisits(pages), f"file://{tmp_path}", archives.train_dictionary(pages))
    rows = {r["page_id"]: r for r in archives.read_archives(paths).collect()}
    assert len(rows) == 199
    assert rows[3]["refers_to"] == 1 and rows[4]["refers_to"] == 2 and rows[3]["payload"] is None
    assert rows[1]["payload"].decode() == "<p>é</p>" * 50 and rows[3]["payload_bytes"] == 450


def test_pages_that_share_an_id_keep_their_own_record(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "a"), (2, "u", "b"), (5, "u", "a"), (5, "u", "b"), (5, "u", "c"), (None, "u", "a")],
                                  "page_id long, url string, html string")
    paths = archives.write_archives(pages, archives.find_revisits(pages), f"file://{tmp_path}")
    rows = [(r["page_id"], r["refers_to"], r["payload"] and r["payload"].decode()) for r in archives.read_archives(paths).collect()]
    assert sorted(rows, key=str) == sorted(
        [(1, None, "a"), (2, None, "b"), (5, 1, None), (5, 2, None), (5, None, "c"), (None, None, "a")], key=str)


def test_damaged_records_are_refused():
    record = archives._record(1, "u", b"body", None, "2026-01-01T00:00:00Z")
    assert archives.parse_record(record)["payload"] == b"body"
    for damaged in (record[:-1], record.replace(b"body", b"bodY"), b"x" + record):
        with pytest.raises(ValueError):
            archives.parse_record(damaged)


def test_entries_hold_between_their_changes(spark):
    day = lambda d: datetime(2026, 1, d)
    entries = spark.createDataFrame(
        [("bad", "Evil.org", day(2), True), ("bad", "evil.org", day(4), False), ("bad", None, day(1), True)],
        "list_name string, domain string, at timestamp, listed boolean")
    captures = [(k, "http://www.EVIL.org:80/x", day(k)) for k in (1, 2, 3, 4)] + [(5, None, day(3)), (6, "http://notevil.org", day(3))]
    found = url_lists.listed_when_fetched(
        spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp"), entries).collect()
    assert {r["page_id"]: r["blocked"] for r in found} == {1: False, 2: True, 3: True, 4: False, 5: False, 6: False}


def test_captures_that_repeat_are_all_returned(spark):
    when = datetime(2026, 1, 3)
    entries = spark.createDataFrame([("bad", "evil.org", datetime(2026, 1, 2), True)],
                                    "list_name string, domain string, at timestamp, listed boolean")
    captures = [(1, "http://evil.org", when)] * 30 + [(None, None, None)] * 2 + [(2, "http://good.org", when)]
    found = url_lists.listed_when_fetched(
        spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp"), entries).collect()
    assert sorted(((r["page_id"] or 0, r["blocked"]) for r in found)) == [(0, False)] * 2 + [(1, True)] * 30 + [(2, False)]


def test_archives_of_others_are_read(spark, tmp_path):
    """Made-up records as other crawlers write them."""
    body = b"<p>hi</p>"
    records = [
        b"WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:uuid:1>\r\nContent-Type: application/warc-fields\r\n"
        b"Content-Length: 15\r\n\r\nsoftware: x/1\r\n\r\n\r\n",
        b"WARC/1.0\r\nwarc-type: request\r\nwarc-record-id: <urn:uuid:2>\r\nwarc-target-uri: <http://a.org/>\r\n"
        b"content-type: application/http;msgtype=request\r\ncontent-length: 18\r\n\r\nGET / HTTP/1.1\r\n\r\n\r\n\r\n",
        b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:3>\r\nWARC-Concurrent-To: <urn:uuid:2>\r\n"
        b"WARC-Concurrent-To: <urn:uuid:1>\r\nWARC-Target-URI: http://a.org/\r\nContent-Type: application/http;\r\n msgtype=response\r\n"
        b"Content-Length: 28\r\n\r\nHTTP/1.1 200 OK\r\n\r\n" + body + b"\r\n\r\n",
    ]
    path = f"{tmp_path}/other.warc.zst"
    with open(path, "wb") as out:
        out.writelines(map(zstandard.compress, records))
    rows = archives.read_archives(spark.createDataFrame([(path,)], "path string")).collect()
    assert [(r["record_type"], r["record_id"], r["page_id"], r["url"]) for r in rows] == [
        ("warcinfo", "<urn:uuid:1>", None, None), ("request", "<urn:uuid:2>", None, "http://a.org/"),
        ("response", "<urn:uuid:3>", None, "http://a.org/")]
    assert [bytes(r["payload"]) for r in rows] == [b"software: x/1\r\n", b"", body]
    assert rows[2]["payload_digest"] == archives._digest(body) and rows[2]["payload_bytes"] == 9
    for damaged in (records[2].replace(b"28", b"27"), records[2].replace(b"200 OK\r\n", b"200 OK\r\nContent-Length: 8\r\n").replace(b": 28", b": 47")):
        with pytest.raises(ValueError):
            archives.parse_record(damaged)


def test_revisits_of_hot_payloads_equal_those_of_others(spark, monkeypatch):
    pages = [(k, "u", "same" if k % 3 else f"page {k % 5}") for k in range(60)] + [(7, "u", "same"), (None, "u", "same")]
    pages = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = []
    for many in (100_000, 10):
        monkeypatch.setattr(archives, "MANY_COPIES", many)
        found.append(sorted(map(tuple, archives.find_revisits(pages).collect())))
    assert found[0] == found[1] and len(found[0]) == 39 + 15
