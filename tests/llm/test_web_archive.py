"""Round trips of pages through web archives. Pages and archives are made up for these tests."""

import gzip

import pytest
from mergeyard.llm import jobs, web_archive
from mergeyard.llm.web_archive import parse_archive, payload_of, read_archives, write_archives

SCHEMA = "page_id bigint, url string, html string"
LONG = "é<p>\r\n\r\nWARC/1.1\r\n" * 300


def written(spark, tmp_path, rows):
    write_archives(spark.createDataFrame(rows, SCHEMA), str(tmp_path / "out"))
    return read_archives(spark, str(tmp_path / "out")).collect()


@pytest.mark.parametrize("segment", [1 << 18, 700])
def test_round_trip(spark, tmp_path, monkeypatch, segment):
    monkeypatch.setattr(web_archive, "SEGMENT_BYTES", segment)
    monkeypatch.setattr(web_archive, "CHUNK_BYTES", 333)
    rows = [(1, "http://a/ b", LONG), (2, None, LONG), (3, "u", LONG + "x"), (4, "u", ""), (5, "u", None), (6, "u", "short"), (7, "u", "short"),
            (8, "u", LONG + "yy"), (8, "u", LONG + "yy"), (None, "u", LONG)]
    found = written(spark, tmp_path, rows)
    assert len(found) == len(rows)
    pages = sorted((r.id.split(":")[2], r.type, r.payload and r.payload.decode(), r.refers_to and r.refers_to.split(":")[2]) for r in found)
    assert pages == sorted([("1", "revisit", None, "2"), ("2", "response", LONG, None), ("3", "response", LONG + "x", None), ("4", "response", b"", None),
                            ("5", "response", b"", None), ("6", "response", "short", None), ("7", "response", "short", None),
                            ("8", "response", LONG + "yy", None), ("8", "response", LONG + "yy", None), ("", "revisit", None, "2")])


def test_incomplete_records_have_no_payload(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(web_archive, "SEGMENT_BYTES", 100)
    parts = list(web_archive.page_records("urn:page:1:x", "u", "x", None, b"a" * 500, "2000-01-01T00:00:00Z"))
    folder = tmp_path / "some"
    folder.mkdir()
    (folder / "part-0").write_bytes(b"".join(p + b"\r\n\r\n" for n, p in enumerate(parts) if n != 2))
    assert [(r.id, r.payload) for r in read_archives(spark, str(folder)).collect()] == [("urn:page:1:x", None)]
    (folder / "part-0").write_bytes(b"".join(gzip.compress(p + b"\r\n\r\n") for p in reversed(parts)))
    assert [r.payload for r in read_archives(spark, str(folder)).collect()] == [b"a" * 500]


def test_archives_of_any_name_and_records_of_any_type(spark, tmp_path):
    note = b"a: b\r\n\r\nc"
    record = lambda kind, block, **more: web_archive._record({"WARC-Type": kind, "WARC-Record-ID": f"<{kind}>", **more}, block) + b"\r\n\r\n"
    records = [record(kind, note) for kind in ("warcinfo", "resource", "metadata")] + [
        record("response", b"HTTP/1.1 200 OK\r\n\r\nbody"), record("revisit", b"HTTP/1.1 200 OK\r\n\r\n"),
        record("conversion", note[:6], **{"WARC-Segment-Number": 1}),
        record("continuation", note[6:], **{"WARC-Segment-Number": 2, "WARC-Segment-Origin-ID": "<conversion>", "WARC-Segment-Total-Length": len(note)})]
    (tmp_path / "2000").mkdir()
    (tmp_path / "2000" / "CC-MAIN-1.warc.gz").write_bytes(b"".join(map(gzip.compress, records[:3])) + b"\0\0")
    (tmp_path / "crawl.warc").write_bytes(b"".join(records[3:]))
    (tmp_path / "_SUCCESS").write_bytes(b"")
    assert {r.id: r.payload for r in read_archives(spark, str(tmp_path)).collect()} == {
        "warcinfo": note, "resource": note, "metadata": note, "conversion": note, "response": b"body", "revisit": None}


def test_damaged_archives_give_what_is_left(monkeypatch):
    one, two, three = (web_archive._record({"WARC-Type": "resource", "WARC-Record-ID": f"<{n}>"}, b"text " * 9) + b"\r\n\r\n" for n in (1, 2, 3))
    found = lambda data: [r["id"] or r["type"] for r in parse_archive(data)]
    packed = [gzip.compress(r) for r in (one, two, three)]
    broken = packed[1][:20] + bytes(len(packed[1]) - 20)
    for size in (1, 7, 1 << 20):
        monkeypatch.setattr(web_archive, "READ_BYTES", size)
        monkeypatch.setattr(web_archive, "UNZIP_BYTES", size)
        assert found(one + two + three) == found(b"".join(packed)) == found(gzip.compress(one + two + three)) == ["1", "2", "3"]
        assert found(one + two.replace(b"Content-Length", b"Content") + three) == ["1", "damaged", "3"]
        assert found(one + two.replace(b"Length: 45", b"Length: x") + three) == ["1", "damaged", "3"]
        assert found(one + two.replace(b"WARC-Type", b"Type") + three) == ["1", "damaged", "3"]
        assert found(one + two[:-20]) == found(one + two[:30]) == ["1", "damaged"]
        assert found(packed[0] + broken + packed[2]) == ["1", "damaged", "3"]
        assert found(packed[0] + packed[1][:-20]) == ["1", "damaged"]
        assert found(one + two.replace(b"Length: 45", b"Length: 4500") + three) == ["1", "damaged", "3"]


def test_framing():
    head = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: gzip, Chunked\r\n\r\n"
    assert payload_of(head + b"3;x=y\r\nabc\r\nA\r\n0123456789\r\n0\r\n\r\n") == b"abc0123456789"
    assert payload_of(head + b"3\r\nab") is None
    assert payload_of(head + b"zz\r\nab\r\n0\r\n\r\n") is None
    assert payload_of(b"HTTP/1.1 200 OK\r\n\r\n3\r\nabc") == b"3\r\nabc"
    assert list(parse_archive(b"")) == []


def test_job_describes_every_page(spark, tmp_path):
    spark.createDataFrame([(1, "u", LONG), (3, "u", LONG), (2, "u", None)], SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    size = len(LONG.encode())
    rows = jobs.archived_pages(spark, str(tmp_path)).orderBy("page_id").collect()
    assert [(r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in rows] == [(1, size, "revisit", 3), (2, 0, "response", None), (3, size, "response", None)]
    assert rows[0].payload_digest == rows[2].payload_digest and rows[1].payload_digest == "da39a3ee5e6b4b0d3255bfef95601890afd80709"
