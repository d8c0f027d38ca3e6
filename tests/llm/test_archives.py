"""Archives as other tools write them; all pages are made up for the test."""

import gzip
import io

import pytest

from featurewright.llm import warc

PAGES = [{"page_id": i, "url": f"http://a/{i}", "sha1": "0" * 40, "refers_to": None, "payload": b"x" * n, "size": n} for i, n in enumerate((0, 9, warc.CHUNK))]


def test_every_member_is_read():
    held = [warc.record(p) for p in PAGES]
    several = gzip.compress(held[0]) + gzip.compress(held[1] + held[2]) + b"\0" * 512
    assert list(warc.records(warc._inflated(io.BytesIO(several)))) == held


@pytest.mark.parametrize("lost", [1, 9, 200])
def test_a_cut_stream_is_an_error(lost):
    whole = gzip.compress(b"".join(map(warc.record, PAGES)))
    with pytest.raises(ValueError):
        list(warc.records(warc._inflated(io.BytesIO(whole[:-lost]))))


def test_records_are_counted(spark, tmp_path):
    (tmp_path / "new").mkdir()
    (tmp_path / "a.warc.gz").write_bytes(b"".join(gzip.compress(warc.record(p)) for p in PAGES))
    files = lambda n: spark.createDataFrame([(str(tmp_path / "a.warc.gz"), n)], warc.FILES)
    assert [r["records"] for r in warc.normalise(files(None), str(tmp_path / "new")).collect()] == [3]
    with pytest.raises(Exception, match="3 records instead of 4"):
        warc.normalise(files(4), str(tmp_path / "new"))


def test_no_pages_and_pages_without_ids(spark):
    schema = "page_id long, url string, html string, payload string"
    assert warc.archive_round_trip(spark.createDataFrame([], schema)).collect() == []
    rows = [(None, None, "same", "clash"), (None, None, "same", None), (4, None, "same", None), (4, "u", "same", None), (7, "u", "same", None)]
    found = warc.archive_round_trip(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r["page_id"] or 0, r["record_type"], r["refers_to"]) for r in found) == [
        (0, "response", None), (0, "response", None), (4, "response", None), (4, "response", None), (7, "revisit", 4),
    ]
