import hashlib

import pytest

from lakeforge.llm.store import open_store
from lakeforge.llm.warc import make_archive, make_record, read_archive, read_archives, write_archives


def test_pages_survive_archiving(spark, scratch):
    long = "<p>" + "same page " * 40
    pages = [(5, "http://a/5", long), (3, "http://a/3", long), (9, None, long), (1, "http://a/ 1\r\nX: y", "short"), (2, "http://a/2", "short"),
             (4, "http://a/4", None), (6, "http://a/6", ""), (7, "http://ä/7", "ü\r\n\r\n" * 30), (8, "http://a/8", "x" * 3_000_000)]
    df = spark.createDataFrame([(*p, "extra") for p in pages], "page_id long, url string, html string, digest string")
    folder = f"{scratch}/archives"
    assert write_archives(df, folder, "2024-01-01T00:00:00Z") == len(pages)
    found = {r["page_id"]: r for r in read_archives(spark, folder).collect()}
    assert len(found) == len(pages)
    for page_id, _, html in pages:
        row, payload = found[page_id], (html or "").encode()
        assert (row["payload_bytes"], row["payload_digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())
        repeats = page_id in (5, 9)
        assert (row["record_type"], row["refers_to"]) == (("revisit", 3) if repeats else ("response", None))
        assert row["payload"] == (None if repeats else payload)


def test_no_pages_make_no_archive(spark, scratch):
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    assert write_archives(empty, f"{scratch}/none", "2024-01-01T00:00:00Z") == 0


def test_archive_begins_with_its_dictionary_and_has_a_frame_for_each_record():
    records = [make_record(k, f"http://a/{k}", f"<html>page {k}</html>".encode() * 20, None, "2024-01-01T00:00:00Z") for k in range(50)]
    parts = list(make_archive(records))
    assert parts[0][:4] == b"\x5d\x2a\x4d\x18" and len(parts) == 51
    assert [lines["WARC-Target-URI"] for lines, _ in read_archive(b"".join(parts))] == [f"http://a/{k}" for k in range(50)]


@pytest.mark.parametrize("uri,kind,path", [
    ("s3a://bucket/a/b?region=eu-west-1", "s3", "bucket/a/b"), ("file:/shared/a", "local", "/shared/a"), ("/shared/a", "local", "/shared/a"),
    ("dbfs:/shared/a", "local", "/dbfs/shared/a")])
def test_storage_names_of_spark_are_known(uri, kind, path):
    store, found = open_store(uri)
    assert (store.type_name, found) == (kind, path)
