"""Archives: records survive a round trip, repeated payloads are kept once."""

from __future__ import annotations

import gzip
import hashlib
from pathlib import Path

from txnrisk.llm.warc import read_archive, write_archive

LONG = "é" * 600
ROWS = [
    (1, "http://a/", LONG), (2, "http://a/", LONG), (9, None, LONG), (3, "http://b/\r\nX: y", "short"),
    (4, "http://b/", "short"), (5, "http://c/", None), (6, "http://c/", ""),
    (7, "http://d/", "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\n\r\n" + "x" * 2000 + "\r\n\r\n"),
    (8, "http://e/", "WARC/1.1\r\n\r\n\r\n"), (10, "http://f/", "y" * 300_000 + "\r"),
]


def test_round_trip_with_revisits(spark, tmp_path):
    path = str(tmp_path / "archive")
    write_archive(spark.createDataFrame(ROWS, "record_id long, url string, payload string")
                  .repartition(3), path)
    found = {r.record_id: r for r in read_archive(spark, path).collect()}
    assert set(found) == {r[0] for r in ROWS}
    for record_id, url, payload in ROWS:
        r, payload = found[record_id], payload or ""
        assert r.payload_digest == hashlib.sha1(payload.encode()).hexdigest()
        assert r.payload_bytes == len(payload.encode())
        assert r.refers_to == (9 if record_id in (1, 2) else None)
        assert r.record_type == ("revisit" if record_id in (1, 2) else "response")
        assert r.payload == (None if record_id in (1, 2) else payload)
        assert r.url == (url and url.replace("\r", "%0D").replace("\n", "%0A"))


def test_files_follow_the_format(spark, tmp_path):
    path = str(tmp_path / "archive")
    write_archive(spark.createDataFrame(ROWS, "record_id long, url string, payload string")
                  .coalesce(1), path)
    types = []
    for file in Path(path).glob("*.gz"):
        data = gzip.decompress(file.read_bytes())
        while data:
            head, _, rest = data.partition(b"\r\n\r\n")
            lines = head.split(b"\r\n")
            assert lines[0] == b"WARC/1.1"
            fields = dict(line.split(b": ", 1) for line in lines[1:])
            size = int(fields[b"Content-Length"])
            assert rest[size:size + 4] == b"\r\n\r\n"
            types.append(fields[b"WARC-Type"])
            data = rest[size + 4:]
    assert sorted(types) == [b"response"] * 8 + [b"revisit"] * 2


def test_repeated_rows_and_no_rows(spark, tmp_path):
    rows = [(1, "u", LONG), (1, "u", LONG), (2, "u", LONG), (2, "u", LONG)]
    df = spark.createDataFrame(rows, "record_id long, url string, payload string")
    write_archive(df, str(tmp_path / "repeated"))
    assert sorted((r.record_id, r.refers_to) for r in read_archive(
        spark, str(tmp_path / "repeated")).collect() if r.refers_to) == [(1, 2), (1, 2)]
    write_archive(df.limit(0), str(tmp_path / "none"))
    assert read_archive(spark, str(tmp_path / "none")).count() == 0


def test_rows_without_an_id_keep_their_payload(spark, tmp_path):
    rows = [(None, "u", LONG), (None, None, "short"), (1, "u", LONG), (2, "u", LONG)]
    write_archive(spark.createDataFrame(rows, "record_id long, url string, payload string"), str(tmp_path / "a"))
    found = [(r.record_id, r.refers_to, r.payload) for r in read_archive(spark, str(tmp_path / "a")).collect()]
    assert sorted(found, key=str) == sorted(
        [(None, None, LONG), (None, None, "short"), (1, 2, None), (2, None, LONG)], key=str)
