import os
from hashlib import sha256

import pytest
import zstandard
from pyspark.sql import functions as F

from staylens.llm.web_archive import DICTIONARY_FRAME, archived_pages, decoded_frames, page_of, parsed_record, read_archives, warc_record, write_archives
from tests.llm.texts import prose

SCHEMA = "page_id long, url string, html string"
LONG = prose(100_000, 1)
COPY = "<p>" + prose(30, 2)


def archives(folder):
    return [open(f"{folder}/{name}", "rb").read() for name in os.listdir(folder) if name.startswith("part-")]


def test_pages_come_back_whole_with_copies_as_revisits(spark, tmp_path):
    odd = [None, "", "é" * 50, "é" * 49, "é" * 50, "é" * 49, "a\r\n\r\nb\x00 ", LONG, LONG, *[COPY] * 40]
    html = [*odd, *[f"<html>{prose(50, i)}" for i in range(300)]]
    ids = [(-1) ** i * i * 10**17 % 2**63 for i in range(len(html))]
    rows = [(i, None if i % 7 == 0 else f"http://é.org/a b\n{i}", text) for i, text in zip(ids, html)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    firsts = {}
    for page_id, text in sorted(zip(ids, html), key=lambda r: r[0]):
        firsts.setdefault(text, page_id)
    found = archived_pages(spark, str(tmp_path)).collect()
    assert len(found) == len(rows) and all(r.fault is None for r in found)
    texts = dict(zip(ids, html))
    for r in found:
        payload = (texts[r.page_id] or "").encode()
        first = firsts[texts[r.page_id]]
        refers = first if len(payload) >= 100 and first != r.page_id else None
        kind = "response" if refers is None else "revisit"
        assert tuple(r)[1:5] == (len(payload), sha256(payload).hexdigest(), kind, refers)


def test_archives_are_standard_frames_with_a_dictionary(spark, tmp_path):
    pages = spark.createDataFrame([(i, f"http://a.org/{i}", f"<html>{prose(200, i)}") for i in range(600)], SCHEMA).coalesce(2)
    write_archives(pages, f"{tmp_path}/small", archive_bytes=150_000)
    files = archives(f"{tmp_path}/small")
    assert len(files) > 2 and all(f[:4] == DICTIONARY_FRAME.to_bytes(4, "little") for f in files)
    size = int.from_bytes(files[0][4:8], "little")
    known = zstandard.ZstdCompressionDict(files[0][8 : 8 + size])
    stream = zstandard.ZstdDecompressor(dict_data=known).stream_reader(files[0][8 + size :], read_across_frames=True)
    assert stream.read().count(b"WARC/1.1\r\n") == sum(f is not None for f in decoded_frames(files[0]))
    back = read_archives(spark, f"{tmp_path}/small").select(page_of(F.col("record_id")), "payload")
    assert {tuple(r) for r in back.collect()} == {(i, f"<html>{prose(200, i)}".encode()) for i in range(600)}


def test_missing_ids_repeated_rows_extra_columns_and_empty_tables(spark, tmp_path):
    rows = [(None, None, COPY, 1), (5, None, COPY, 2), (5, None, COPY, 3), (None, "u", None, 4)]
    write_archives(spark.createDataFrame(rows, SCHEMA + ", first int"), f"{tmp_path}/odd")
    found = read_archives(spark, f"{tmp_path}/odd", payloads=False)
    assert sorted(r.record_type for r in found.collect()) == ["response", "response", "response", "revisit"]
    write_archives(spark.createDataFrame([], SCHEMA), f"{tmp_path}/none")
    assert read_archives(spark, f"{tmp_path}/none").isEmpty()


@pytest.mark.parametrize(
    "old,new,fault",
    [
        (b"WARC/1.1", b"WARC/9.9", "version"),
        (b"WARC-Date", b"WARC-Dote", "header"),
        (b"Content-Length: 8", b"Content-Length: 9", "length"),
        (b"hello", b"hallo", "digest"),
        (b"hello", b"hello!", "length"),
        (b"hello", b"hello", None),
    ],
)
def test_faults_are_named(old, new, fault):
    record = warc_record(1, "http://a.org/", b"hello", 5, sha256(b"hello").hexdigest(), None, "2024-01-01T00:00:00Z")
    assert parsed_record(record.replace(old, new)).get("fault") == fault


def test_broken_and_cut_off_frames_leave_the_others_readable():
    frames = [zstandard.ZstdCompressor(write_checksum=True).compress(text * 50) for text in (b"one", b"two", b"three")]
    damaged = frames[1][:-1] + bytes([frames[1][-1] ^ 1])
    assert list(decoded_frames(frames[0] + damaged + frames[2])) == [b"one" * 50, None, b"three" * 50]
    assert list(decoded_frames(frames[0] + frames[2][:-6])) == [b"one" * 50, None]
    assert list(decoded_frames(b"")) == [] and list(decoded_frames(b"no archive")) == [None]
