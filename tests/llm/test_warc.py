import gzip
import random
from hashlib import sha1

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from blocklens.llm import capture_index, queries
from blocklens.llm.capture_index import build_capture_index, merge_runs, url_key
from blocklens.llm.warc import read_archives, write_archives
from blocklens.llm.warc_format import Capture, gzip_member, read_records, write_record
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_frames_equal, make_df, collect_tuples

# All pages and URLs in this module are synthetic test data.
PAGE_SCHEMA = "page_id long, url string, html string"
LARGE, JUST_TOO_SMALL = "é" * 500, "x" * 999
WARC_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\0"
EDGE_CASE_PAGES = [
    (1, "http://a.example/1", LARGE),
    (7, "http://a.example/7", LARGE),
    (7, "http://a.example/7", LARGE),
    (None, None, LARGE),
    (2, "", JUST_TOO_SMALL),
    (3, "http://a.example/ä b\r\nWARC-Type: revisit", JUST_TOO_SMALL),
    (4, "http://a.example/4", None),
    (5, "http://a.example/5", ""),
    (6, "http://a.example/6", WARC_LIKE_PAYLOAD),
    (8, "http://a.example/8", "long " * 3_500_000),
]


def test_pages_round_trip_through_standard_warc_archives(
    spark, tmp_path, as_on_a_cluster
):
    archive_dir = tmp_path / "archives"
    pages_df = with_conflicting_columns(make_df(spark, PAGE_SCHEMA, EDGE_CASE_PAGES))
    write_archives(pages_df, str(archive_dir), records_per_archive=2)
    records = read_archives(spark, str(archive_dir)).collect()
    assert len(records) == len(EDGE_CASE_PAGES)

    payloads = {page_id: (html or "").encode() for page_id, _, html in EDGE_CASE_PAGES}
    for record in records:
        payload = payloads[record.page_id]
        is_revisit = record.page_id in (1, None)
        assert record.payload_bytes == len(payload)
        assert record.payload_digest == sha1(payload).hexdigest()
        expected = ("revisit", 7, None) if is_revisit else ("response", None, payload)
        assert (record.record_type, record.refers_to, record.payload) == expected
    urls = {record.page_id: record.url for record in records}
    assert urls[None] is None and urls[2] is None
    assert urls[3] == "http://a.example/ä%20b%0D%0AWARC-Type:%20revisit"

    def read_header(page_id):
        record = next(record for record in records if record.page_id == page_id)
        member = (archive_dir / record.archive).read_bytes()[record.offset :][
            : record.length
        ]
        version, *fields = (
            gzip.decompress(member).split(b"\r\n\r\n")[0].decode().split("\r\n")
        )
        assert version == "WARC/1.1"
        return dict(field.split(": ", 1) for field in fields)

    assert (
        read_header(1)["WARC-Refers-To"]
        == read_header(7)["WARC-Record-ID"]
        != read_header(1)["WARC-Record-ID"]
    )
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in archive_dir.glob("*.warc.gz")
    )
    assert decompressed.count(b"WARC-Record-ID") == len(EDGE_CASE_PAGES)
    with pytest.raises(AnalysisException):
        write_archives(pages_df, str(archive_dir))


def test_rejects_corrupted_archives():
    capture = Capture(1, "http://a.example/", "2020-01-01T00:00:00Z")
    member = write_record(capture, sha1(b"page").hexdigest(), 4, b"page", None)
    content = gzip.decompress(member)
    assert [record.payload for record in read_records(memoryview(member * 2))] == [
        b"page"
    ] * 2
    # These archives are corrupted on purpose.
    modified = content.replace(b"\npage", b"\nPage")
    truncated = content[:-6]
    for corrupted in (
        member[:-3],
        b"junk" + member,
        *map(gzip_member, (modified, truncated)),
    ):
        with pytest.raises(ValueError):
            list(read_records(memoryview(corrupted)))


@settings(max_examples=300)
@given(st.lists(st.lists(st.integers(0, 9)).map(sorted), max_size=11))
def test_loser_tree_merges_any_number_of_runs(runs):
    assert list(merge_runs(runs)) == sorted(item for run in runs for item in run)


def test_url_key_canonicalizes_urls(spark):
    expected_keys = {
        "https://WWW.Example.org:443/A?b=2&a=1#top": "org,example)/a?a=1&b=2",
        "http://user@blog.example.org": "org,example,blog)/",
        "http://example.org:8080/x@y": "org,example:8080)/x@y",
        "not a url": "not a url)/",
        None: "",
    }
    result_df = make_df(spark, "url string", zip(expected_keys)).selectExpr(
        "url", url_key("url")
    )
    assert dict(result_df.collect()) == expected_keys


def test_capture_index_is_globally_sorted_when_url_spans_range_partitions(
    spark, tmp_path, monkeypatch, configure, as_on_a_cluster
):
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "20"})
    monkeypatch.setattr(capture_index, "MAX_RANGE_CAPTURES", 50)
    monkeypatch.setattr(capture_index, "RUN_CAPTURES", 30)
    rng = random.Random(1)
    captures = [
        (max(0, rng.randrange(-100, 150)), rng.randrange(-40, 40) * 10**7, page_id)
        for page_id in range(-300, 300)
    ]
    rows = [
        (page_id, f"http://s{site:03}.example/", "", timestamp)
        for site, timestamp, page_id in captures
    ]
    archive_dir = str(tmp_path / "archives")
    write_archives(
        make_df(spark, f"{PAGE_SCHEMA}, time long", rows),
        archive_dir,
        "timestamp_seconds(time)",
    )
    index_df = build_capture_index(read_archives(spark, archive_dir)).selectExpr(
        "position", "page_id", "unix_seconds(captured_at)", "capture_no", "n_captures"
    )
    captures.sort()
    sites = [site for site, _, _ in captures]
    assert collect_tuples(index_df) == [
        (
            position,
            page_id,
            timestamp,
            position - sites.index(site) + 1,
            sites.count(site),
        )
        for position, (site, timestamp, page_id) in enumerate(captures)
    ]


@pytest.mark.parametrize("rows", [EDGE_CASE_PAGES[:-1], []], ids=["odd", "empty"])
def test_query_matches_reference_sql(spark, tmp_path, rows):
    make_df(spark, PAGE_SCHEMA, rows).write.parquet(str(tmp_path / "pages.parquet"))
    with duckdb.connect() as db:
        db.read_parquet(f"{tmp_path}/pages.parquet/*.parquet").create_view("pages")
        expected = db.sql(queries.ARCHIVE_RECORDS_SQL).to_arrow_table()
    records_df = queries.archive_round_trip(spark, str(tmp_path))
    assert_frames_equal(records_df.select(expected.schema.names), expected)
