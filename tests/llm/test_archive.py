"""Web archives written and read back."""

from __future__ import annotations

import gzip
import hashlib
from pathlib import Path

from flightmart.llm import warc

SCHEMA = "page_id long, url string, html string, record_type string"
LONG = "<p>é</p>" * 40


def pages():
    return [
        (5, "http://a.example/1", LONG, "x"),
        (3, "http://a.example/2", LONG, "x"),
        (9, "http://a.example/3", LONG, "x"),
        (10, None, "short", None),
        (11, "http://a.example/\r\nInjected: header", "short", "x"),
        (12, "u", None, "x"),
        (13, "u", "", "x"),
        (14, "u", "WARC/1.1\r\n\r\n" * 30, "x"),
        (15, "u", "x" * 3_000_000, "x"),
    ]


def test_round_trip(spark, scratch):
    warc.write_pages(spark.createDataFrame(pages(), SCHEMA), f"{scratch}/a")
    found = {int(r.record_id.rpartition(":")[2]): r for r in warc.read_warc(spark, f"{scratch}/a").collect()}
    assert set(found) == {p[0] for p in pages()}
    for page_id, _, html, _ in pages():
        data, row = (html or "").encode(), found[page_id]
        revisit = page_id in (5, 9)
        assert row.record_type == ("revisit" if revisit else "response")
        assert row.refers_to == ("urn:page:3" if revisit else None)
        assert row.payload_length == len(data)
        assert row.payload_digest == hashlib.sha256(data).hexdigest()
        assert (row.payload is None) if revisit else (bytes(row.payload) == data)
    for file in Path(scratch, "a").glob("*.warc.gz"):
        assert gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\nWARC-Type: ")
    assert not list(Path(scratch, "a").glob("*.part"))


def test_header_filters_are_pushed_down(spark, scratch):
    warc.write_pages(spark.createDataFrame(pages(), SCHEMA), f"{scratch}/a")
    records = warc.read_warc(spark, f"{scratch}/a", with_payload=False)
    wanted = records.where("record_type = 'revisit' and target_uri in ('http://a.example/3', 'u') and payload_length > 1")
    plan = wanted._jdf.queryExecution().executedPlan().toString()
    assert "= revisit" not in plan and "payload_length" in plan.split("Filter")[1]
    assert [r.record_id for r in wanted.collect()] == ["urn:page:9"]
    assert records.where("payload is not null").count() == 0


def test_reader_skips_content_and_partitions_by_file(tmp_path):
    for name in "ab":
        row = {"record_type": "response", "record_id": name, "target_uri": "u", "payload_digest": "d", "refers_to": None}
        record = type("Row", (), row | {"payload_length": 3, "payload": b"abc"})
        (tmp_path / f"{name}.warc.gz").write_bytes(gzip.compress(warc._record_bytes(record)))
    reader = warc.WarcReader(str(tmp_path), with_payload=True)
    parts = reader.partitions()
    assert len(parts) == 2
    assert [r for p in parts for r in reader.read(p)] == [("response", n, "u", "d", None, 3, b"abc") for n in "ab"]
    reader.wanted = {"record_id": {"b"}}
    assert [r[1] for p in parts for r in reader.read(p)] == ["b"]


def test_empty_table(spark, scratch):
    warc.write_pages(spark.createDataFrame([], SCHEMA), f"{scratch}/a")
    assert warc.read_warc(spark, f"{scratch}/a").collect() == []


def test_folders_by_their_hadoop_names():
    names = ["s3a://bucket/a", "s3n://bucket/a", "s3://bucket/a", "hdfs://host/s3a://a", "file:///a"]
    assert [warc.store_uri(n) for n in names] == ["s3://bucket/a"] * 3 + names[3:]
