"""Tests for reading, validating and merging feeds. The corrupt lines are synthetic."""

import datetime as dt
import json
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from gatesight.functions.events import padded_id
from gatesight.jobs import ingest as jobs
from gatesight.plans import feed_lines, ingest
from gatesight.queries.ingest import ingest_site_files
from gatesight.schema import EVENT, FEED_LINE, STORED_EVENT
from gatesight.sources.feeds import (
    APP,
    CORRUPT_RECORD,
    FEEDS,
    FILE,
    VPN,
    read_csv,
    write_csv,
)
from gatesight.sources.tables import read_feeds
from gatesight.streaming.detector import Ingest
from tests.support import (
    assert_same_rows,
    run_duckdb_query,
    column,
    configured,
    create_df,
    collect_records,
    write_table,
)

LOAD_DATE = dt.date(2025, 6, 30)
EXPECTED_TIMESTAMP = dt.datetime(2025, 6, 3, 9, 5, 7, tzinfo=dt.timezone.utc)

VALID_TIMES = {
    VPN: ["2025-06-03 09:05:07"],
    APP: ["06/03/2025 09:05:07", "6/3/2025 9:5:7"],
    FILE: ["20250603T090507Z"],
}
INVALID_TIMES = {
    VPN: [
        "2025-6-3 09:05:07",
        "2025-06-31 09:05:07",
        "2025-06-03 24:00:00",
        "2025-06-03 09:05:60",
        "2025-06-03 09:05:07\n",
        "2025-06-03T09:05:07",
        "٢٠٢٥-06-03 09:05:07",
        "0000-06-03 09:05:07",
    ],
    APP: [
        "06/03/25 09:05:07",
        "13/06/2025 09:05:07",
        "02/29/2025 09:05:07",
        "006/03/2025 09:05:07",
    ],
    FILE: [
        "20250603t090507z",
        "20250603T090507",
        "20250603T090507Z +02",
        "2025-06-03 09:05:07",
    ],
}


@pytest.fixture
def raw_dir(tmp_path) -> Path:
    """Write one CSV file per feed, with headers that differ from the declared column names."""
    feeds = {
        "vpn_logs.csv": [
            "user,timestamp,source_ip,country,session_minutes,is_anomaly,anomaly_type",
            "007,2025-06-03 09:05:07,10.0.0.1,NA,45.0,False,none",
            "007,2025-06-03 09:05:08,10.0.0.1,NA,long,False,none",
            ",2025-06-03 09:05:07,10.0.0.1,NL,45,False,none",
        ],
        "app_logs.csv": [
            "username,event_time,app_name,status,role,is_anomaly,anomaly_type",
            'ana ,6/2/2025 23:59:59,"contracts, ""legal""",fail,clerk,True,failed_storm',
            "ana,31/31/2025 09:05:07,mail,fail,clerk,,",
        ],
        "file_logs.csv": [
            "userId,ts,resource_path,bytes_transferred,action,is_anomaly,anomaly_type",
            "bo,20250604T000000Z,C:\\temp\\,30000000000,read,false,none",
            "bo,20250604T000000Z,C:\\temp\\,30000000000,read,false,none",
            "bo,20250604T000001Z,/cut-off",
        ],
    }
    folder = tmp_path / "raw"
    folder.mkdir()
    for name, lines in feeds.items():
        (folder / name).write_text("\r\n".join(lines))
    return folder


@pytest.mark.parametrize("feed", VALID_TIMES, ids=lambda feed: feed.source)
def test_accepts_only_valid_timestamps_in_feed_format(spark, feed):
    raw_times = VALID_TIMES[feed] + INVALID_TIMES[feed]
    raw_df = create_df(
        spark,
        [{feed.user_column: " ", feed.time_column: text} for text in raw_times],
        feed.columns,
    )
    validated_df = ingest.normalize_and_validate({feed: raw_df})

    assert column(ingest.get_accepted_rows(validated_df), "event_ts") == [
        EXPECTED_TIMESTAMP
    ] * len(VALID_TIMES[feed])
    reasons = {
        row["raw_time"]: row["reason"]
        for row in collect_records(ingest.get_rejected_rows(validated_df))
    }
    assert reasons == dict.fromkeys(INVALID_TIMES[feed], "bad_time")


@pytest.mark.parametrize("multiline", [True, False])
def test_ingest_preserves_strings_and_quarantines_full_rows(
    spark, raw_dir, tmp_path, multiline
):
    outputs = jobs.ingest_feeds(
        spark,
        str(raw_dir),
        str(tmp_path / "out"),
        jobs.IngestOptions(multiline=multiline),
    )

    events = collect_records(outputs["events"], "event_seq")
    assert [
        (e["event_id"], e["user_id"], e["country"] or e["resource"]) for e in events
    ] == [
        ("000000", "ana ", 'contracts, "legal"'),
        ("000001", "007", "NA"),
        ("000002", "bo", "C:\\temp\\"),
        ("000003", "bo", "C:\\temp\\"),
    ]
    assert len(list((tmp_path / "out" / "events").glob("event_date=*"))) == 3
    rejected_rows = collect_records(outputs["quarantine"], "reason")
    assert [row["reason"] for row in rejected_rows] == [
        "bad_time",
        "malformed_record",
        "malformed_record",
        "missing_user",
    ]
    assert json.loads(rejected_rows[0]["raw_row"])["user_role"] == "clerk"
    assert column(outputs["quarantine_report"], "row_count") == [1] * 4
    assert column(outputs["ingest_report"], "labelled_pct") == [25.0]


def test_integer_columns_accept_decimal_notation_and_nulls(spark, raw_dir):
    expected = {
        f"{2**63 - 1}.0": 2**63 - 1,
        "-1": -1,
        "100.00": 100,
        "nan": None,
        "": None,
    }
    invalid = ["1.5", "many", str(2**63)]
    lines = [
        f"ana,t,{text},{text},read,False,none"
        for text in ["header", *expected, *invalid]
    ]
    (raw_dir / "file_logs.csv").write_text("\n".join(lines))
    rows = collect_records(read_csv(spark, str(raw_dir))[FILE])

    valid_rows = [row for row in rows if row[CORRUPT_RECORD] is None]
    assert {
        row["resource_path"] or "": row["bytes_transferred"] for row in valid_rows
    } == expected
    assert [row["resource_path"] for row in rows if row not in valid_rows] == invalid


def write_malformed_feeds(raw_dir: Path) -> str:
    """Write a 1,000-record app feed with mixed line endings and an unclosed quote in record 11."""
    lines = [
        f"user{n},06/03/2025 09:05:07,mail,fail,clerk,False,none" for n in range(1_000)
    ]
    lines[10] = 'user10,06/03/2025 09:05:07,"mail'
    terminated_lines = (
        line + ("\r\n" if 300 < n < 700 else "\n")
        for n, line in enumerate(["head", *lines])
    )
    for feed in FEEDS:
        (raw_dir / f"{feed.table}.csv").mkdir(parents=True)
    (raw_dir / "app_logs.csv" / "site.csv").write_bytes(
        "".join(terminated_lines).encode()
    )
    return str(raw_dir)


@pytest.mark.parametrize("job", ["batch", "sites", "stream"])
def test_malformed_line_does_not_affect_other_lines_in_split_file(spark, tmp_path, job):
    raw_dir = write_malformed_feeds(tmp_path / "raw")
    out_dir = str(tmp_path / "out")
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "9000"}):
        assert (
            read_csv(spark, raw_dir)[APP]
            .select(F.spark_partition_id())
            .distinct()
            .count()
            > 1
        )
        if job == "stream":
            stream = Ingest(spark, raw_dir, out_dir)
            stream.start().awaitTermination()
            outputs = {
                "events": stream.result(),
                "quarantine": stream.quarantine.read(),
            }
        else:
            run_job = jobs.ingest_feeds if job == "batch" else jobs.ingest_site_files
            outputs = run_job(spark, raw_dir, out_dir)

    assert column(outputs["events"], "anomaly_type") == ["none"] * 999
    (rejected_row,) = collect_records(outputs["quarantine"])
    if job == "sites":
        assert (
            rejected_row["file_name"].endswith("site.csv")
            and rejected_row["rejected_line"][-5:] == '"mail'
        )
        assert column(outputs["line_report"], "line_count", "outcome") == [999, 1]


def test_multiline_ingest_fails_on_malformed_record_spanning_lines(spark, tmp_path):
    raw_dir = write_malformed_feeds(tmp_path / "raw")
    options = jobs.IngestOptions(multiline=True)
    with pytest.raises(Exception, match="damaged record of the app feed spans lines"):
        jobs.ingest_feeds(spark, raw_dir, str(tmp_path / "out"), options)
    assert not (tmp_path / "out").exists()


def test_unparseable_label_becomes_null_without_rejecting_row(spark, raw_dir):
    labels = {"True": True, "false": False, "nan": None, "N/A": None, "": None}
    lines = [f"ana,t,app {text},fail,clerk,{text},none" for text in ["header", *labels]]
    (raw_dir / "app_logs.csv").write_text("\n".join(lines))
    rows = collect_records(read_csv(spark, str(raw_dir))[APP])
    assert {row["app_name"][4:]: row["is_anomaly"] for row in rows} == labels
    assert not any(row[CORRUPT_RECORD] for row in rows)


def test_site_lines_are_written_as_part_files_with_headers(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr("gatesight.sources.feeds.LINES_PER_FILE", 40)
    expected = run_duckdb_query("ingest_site_files", awkward_dir)
    assert_same_rows(ingest_site_files(spark, awkward_dir), expected)


def test_strict_ingest_fails_before_writing(spark, raw_dir, tmp_path):
    with pytest.raises(jobs.MalformedTimestampError, match="31/31/2025"):
        jobs.ingest_feeds(
            spark, str(raw_dir), str(tmp_path / "out"), jobs.IngestOptions(strict=True)
        )
    assert not (tmp_path / "out").exists()


def test_null_markers_are_configurable(spark):
    row = {
        "vpn_user": "ana",
        "login_time": VALID_TIMES[VPN][0],
        "source_ip": "n/a",
        "country": "NA",
    }
    (event,) = collect_records(
        ingest.normalize_and_validate(
            {VPN: create_df(spark, [row], VPN.columns)}, ["n/a"]
        )
    )
    assert (event["ip"], event["country"]) == (None, "NA")


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    tokens = ['"', ",", "\\", "\n", "\r", " ", "#", "\x00", "\ufeff", "null", "😀"]
    texts = [
        "".join(parts) for size in (1, 2, 3) for parts in product(tokens, repeat=size)
    ]
    rows = [
        {"userid": text, "resource_path": text, "anomaly_type": text} for text in texts
    ]
    raw_dfs = {feed: create_df(spark, rows, feed.columns) for feed in FEEDS}
    write_csv(raw_dfs, str(tmp_path))
    for feed, reloaded_df in read_csv(spark, str(tmp_path), multiline=True).items():
        assert_same_rows(reloaded_df.select(*feed.columns), raw_dfs[feed])


def test_padded_id_does_not_truncate_beyond_six_digits(spark):
    ids_df = spark.range(999_999, 1_000_001).select(
        padded_id("id").alias("padded"), "id"
    )
    assert column(ids_df, "padded", "id") == ["999999", "1000000"]


def test_merge_recovers_from_missing_files_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    store_dir = tmp_path / "store"

    def run_merge() -> dict:
        outputs = jobs.merge_delivery(
            spark,
            read_feeds(spark, awkward_dir),
            str(store_dir),
            str(tmp_path / "out"),
            LOAD_DATE,
        )
        return collect_records(outputs["merge_report"])[0]

    with configured(spark, {"spark.sql.files.maxRecordsPerFile": "50"}):
        first_report = run_merge()
    for part_file in sorted(store_dir.glob("*/*.parquet"))[1::2]:
        part_file.unlink()
    second_report = run_merge()
    third_report = run_merge()

    assert 0 < second_report["added_count"] < first_report["added_count"]
    assert (third_report["added_count"], third_report["present_count"]) == (
        0,
        first_report["added_count"],
    )
    stored_df = spark.read.parquet(str(store_dir))
    assert_same_rows(
        stored_df.select(*EVENT),
        run_duckdb_query("shared/accepted_events", awkward_dir),
    )
    assert (
        stored_df.select("event_id").distinct().count() == first_report["added_count"]
    )


def test_merge_rejects_store_not_partitioned_by_load_date(spark, raw_dir, tmp_path):
    store_dir = tmp_path / "store"
    store_dir.mkdir()
    write_table(
        store_dir / "events.parquet",
        [{"event_id": 1, "load_date": LOAD_DATE}],
        STORED_EVENT,
    )
    with pytest.raises(ValueError, match="not partitioned"):
        jobs.merge_feeds(
            spark, str(raw_dir), str(store_dir), str(tmp_path / "out"), LOAD_DATE
        )


def test_line_parser_enforces_csv_standard(spark):
    long_path = 'x,"' * 20_000
    valid = {
        '007,t,"a ""b"", c",-007,NA,TRUE,': ('a "b", c', -7, "NA", True),
        '"",t, null,"N/A","None",nan,x': (" null", None, None, None),
        "u,t,\\,9223372036854775807,\u2028,fAlSe,x": ("\\", 2**63 - 1, "\u2028", False),
        'u,t,"{}",1,read,,x'.format(long_path.replace('"', '""')): (
            long_path,
            1,
            "read",
            None,
        ),
    }
    malformed = [
        "userid,ts,resource_path,bytes_transferred,action,is_anomaly,anomaly_type",
        " ",
        "u,t,p,1,read,True",
        "u,t,p,1,read,True,x,",
        'u,t,"p,1,read,True,x',
        'u,t,p"q,1,read,True,x',
        'u,t,"p"q,1,read,True,x',
        "u,t,p,1,read,yes,x",
        *(
            f"u,t,p,{number},read,True,x"
            for number in ("+1", " 1", "1.0", "-", "１", 2**63)
        ),
    ]
    lines = [
        {"file_name": "a.csv", "line_no": line_no, "feed": "file", "raw_line": text}
        for line_no, text in enumerate(["the header", "", *valid, *malformed], start=1)
    ]
    parsed_df = feed_lines.parse(create_df(spark, lines, FEED_LINE))

    values_by_line = {
        r["raw_line"]: (r["resource"], r["bytes"], r["action"], r["is_anomaly"])
        for r in collect_records(parsed_df)
    }
    assert values_by_line == valid | dict.fromkeys(malformed, (None,) * 4)
    assert (
        column(feed_lines.malformed_lines(parsed_df), "raw_line", "line_no")
        == malformed
    )
    assert collect_records(feed_lines.count_lines_per_file(parsed_df)) == [
        {
            "file_name": "a.csv",
            "sound_count": len(valid),
            "malformed_count": len(malformed),
        }
    ]
