import base64
import glob
import hashlib
import io
import os
import zipfile
from collections import defaultdict

from frameops.llm import warc_archives
from frameops.llm.warc_archives import read_archives, write_archives, zip_members
from frameops.session import run_folder

SCHEMA = "page_id long, url string, html string"


def test_round_trip(spark):
    rows = [(n, f"http://a.example/{n} x", f"<p>é {n % 7}</p>" * 50) for n in range(100)]
    rows += [(200, None, None), (201, "u", ""), (202, "http://b.example", "once\r\n\r\ntwice"), (None, "v", "only here")]
    packages = write_archives(spark, spark.createDataFrame(rows, SCHEMA), run_folder(spark, "test archives 100%"))
    records = {r["page_id"]: r for r in read_archives(spark, packages).collect()}
    assert len(records) == len(rows)
    groups = defaultdict(list)
    for page_id, _, html in rows:
        if page_id is not None:
            groups[html or ""].append(page_id)
    for page_id, _, html in rows:
        record, payload = records[page_id], (html or "").encode()
        original = max(groups[html or ""], default=None)
        assert record["payload_bytes"] == len(payload)
        assert record["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if page_id == original:
            assert (record["record_type"], record["refers_to"], bytes(record["payload"])) == ("response", None, payload)
        else:
            assert (record["record_type"], record["refers_to"], record["payload"]) == ("revisit", original, None)


def test_small_payloads_are_all_kept(spark):
    rows = [(1, "a", "short"), (2, "b", "short"), (3, "c", "long enough"), (4, "d", "long enough"), (4, "d", "long enough")]
    packages = write_archives(spark, spark.createDataFrame(rows, SCHEMA), run_folder(spark, "test-archives"), min_revisit_bytes=8)
    kinds = sorted((r["page_id"], r["record_type"], r["refers_to"]) for r in read_archives(spark, packages).collect())
    assert kinds == [(1, "response", None), (2, "response", None), (3, "revisit", 4), (4, "response", None), (4, "response", None)]


def test_packages_are_plain_zip_files_of_gzipped_records(spark):
    packages = write_archives(spark, spark.createDataFrame([(1, "a", "page")], SCHEMA), run_folder(spark, "test-archives"))
    (path,) = (p for p in glob.glob(packages.removeprefix("file:") + "/part-*") if os.path.getsize(p))
    with zipfile.ZipFile(path) as package:
        assert package.testzip() is None
        assert set(package.namelist()) == {warc_archives.DATA, warc_archives.INDEX}


def test_directories_with_and_without_64_bit_fields(monkeypatch):
    for limit in (None, 10):
        if limit:  # makes the writer use ZIP64 fields for everything
            monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
            monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
        out = io.BytesIO()
        with zipfile.ZipFile(out, "w") as package:
            package.writestr("one", b"first " * 9)
            package.writestr("packed", b"x" * 99, zipfile.ZIP_DEFLATED)
            package.writestr("two", b"second " * 9)
            package.comment = b"a comment"
        members = zip_members(out, len(out.getvalue()))
        assert {name: out.getvalue()[at : at + size] for name, (at, size) in members.items()} == {
            "one": b"first " * 9, "two": b"second " * 9,
        }


def test_empty_table(spark):
    packages = write_archives(spark, spark.createDataFrame([], SCHEMA), run_folder(spark, "test-archives"))
    assert read_archives(spark, packages).count() == 0
