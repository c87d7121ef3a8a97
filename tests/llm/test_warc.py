"""Web archives written and read back. All pages are made up."""

from __future__ import annotations

import io
from base64 import b32encode
from hashlib import sha1

import zstandard
from pyspark.sql import functions as F

from cartwright.llm.warc import (
    archived_pages, fetch_records, frame_table, parse_records, read_archives, write_archives)

PAGES = "page_id long, url string, html string, record_type int, place string"


def pages() -> list[tuple]:
    rows = [(i, f"https://a.example/{i}?q=é\r\nX: 1", f"<p>{i % 40} é\r\n\r\nWARC/1.1</p>" * 9, 1, "")
            for i in range(200)]
    rows += [(300, None, None, 1, ""), (301, "https://b.example", "", 1, ""), (None, None, "x", 1, "")]
    rows += [(400, "https://c.example", "long " * 50_000, 1, ""), (401, "u", "ab", 1, ""), (402, "u", "ab", 1, "")]
    return rows + rows[-1:] * 3


def digest(text: str | None) -> str:
    return b32encode(sha1((text or "").encode()).digest()).decode()


def test_what_was_archived_comes_back(spark, tmp_path):
    rows, kept = pages(), {}
    for page, _, html, *_ in rows:
        kept[html or ""] = max(kept.get(html or "", -1), page or -1)
    got = archived_pages(spark.createDataFrame(rows, PAGES), f"{tmp_path}/a").collect()
    assert sorted((r[0] or -1, r[1], r[2]) for r in got) == sorted(
        (page or -1, len((html or "").encode()), digest(html)) for page, _, html, *_ in rows)
    by_digest = {digest(html): page for html, page in kept.items()}
    responses = [r for r in got if r["record_type"] == "response"]
    assert {r["payload_digest"]: r["page_id"] or -1 for r in responses} == by_digest
    assert len(responses) == len(by_digest)
    assert all(r["refers_to"] == by_digest[r["payload_digest"]]
               for r in got if r["record_type"] == "revisit")


def test_frames_are_independent_and_the_file_is_plain_zstandard(spark, tmp_path):
    docs = spark.createDataFrame(pages(), PAGES).repartition(3)
    index = write_archives(docs, f"file:{tmp_path}/b", frame_bytes=3000, archive_bytes=600)
    archives = [r[0] for r in index.select("archive").distinct().collect()]
    assert len(archives) > 3 and max(len(frame_table(path)) for path in archives) > 1
    assert not (tmp_path / "b/staged").exists()
    whole = []
    for path in archives:
        with open(path.removeprefix("file:"), "rb") as file:
            data = zstandard.ZstdDecompressor().stream_reader(
                io.BytesIO(file.read()), read_across_frames=True).read()
        whole += parse_records(data)
    read = sorted(map(tuple, read_archives(index).collect()), key=lambda r: r[0])
    assert read == sorted(whole, key=lambda r: r[0]) and len(read) == len(pages())
    some = index.where(F.crc32(F.col("record_id").cast("binary")) % 7 == 0)
    ids = {r["record_id"] for r in some.collect()}
    assert sorted(map(tuple, fetch_records(some).collect()), key=lambda r: r[0]) == [
        r for r in read if r[0] in ids]
    payload = {r[1]: r[7] for r in read}
    assert payload["400"].decode() == "long " * 50_000


def test_short_payloads_are_written_out_each_time(spark, tmp_path):
    docs = spark.createDataFrame(pages(), PAGES)
    records = read_archives(write_archives(docs, f"{tmp_path}/c", revisit_bytes=3), payloads=False)
    short = records.where("payload_bytes < 3").collect()
    assert len(short) == 8 and {r["record_type"] for r in short} == {"response"}
    assert records.where("record_type = 'revisit'").count() == 160


def test_no_pages(spark, tmp_path):
    assert archived_pages(spark.createDataFrame([], PAGES), f"{tmp_path}/d").count() == 0
