"""Test CSV ingestion, snapshots and change detection. The malformed exports are synthetic."""

import json

import pytest
from py4j.protocol import Py4JJavaError

from forecourt import cars
from forecourt.operators.profiling import count_rule_violations
from forecourt.plans import ingestion
from forecourt.plans.cleaning import clean_listings
from forecourt.plans.cleaning_sql import CLEAN_LISTINGS
from forecourt.plans.ingestion_sql import EXPORTED_LISTINGS
from forecourt.plans.profiling import RANGE_RULES
from forecourt.sources import csv_exports
from forecourt.sources.catalog import SchemaError, read_table
from forecourt.sources.snapshot import Snapshot
from forecourt.sources.storage import Journal
from forecourt.sources.tables import Table
from forecourt.streaming.ingestion import ExportIngestion
from tests.support import (
    NAN,
    add_rows,
    assert_same_rows,
    at,
    index_by_key,
    physical_plan,
    collect_rows,
    run_sql,
    read_stored_table,
)

HEADER = ",".join(cars.LISTING_FIELDS)
LINE = "2019,17.5,1500,Petrol,1,9000,Kia,Manual,Red,Full,0,Yes"


def write_export(directory, filename, *lines):
    directory.mkdir(parents=True, exist_ok=True)
    (directory / filename).write_bytes("\n".join(lines).encode())


def test_scan_applies_predicate_pushdown_and_column_pruning(spark, small):
    plan = physical_plan(ingestion.scan_listings(spark, small))
    assert "EqualTo(brand,Toyota)" in plan
    assert "color" not in plan
    limited_df = ingestion.scan_listings(
        spark, small, where=None, fields=["color"], limit=3
    )
    assert (limited_df.columns, limited_df.count()) == (["color"], 3)


def test_files_and_archive_produce_same_rows(spark, awkward, tmp_path):
    for export in collect_rows(run_sql(awkward, "FROM listing_files")):
        write_export(tmp_path, f"{export['file_id']}.csv", export["csv_text"] or "")
    expected = run_sql(awkward, EXPORTED_LISTINGS)
    types = cars.LISTING_TYPES
    assert_same_rows(ingestion.ingest_export_folder(spark, str(tmp_path)), expected)
    lines_df = csv_exports.extract_archive_lines(
        read_table(spark, awkward, "listing_files"), types
    )
    assert_same_rows(
        csv_exports.select_valid_rows(csv_exports.parse_lines(lines_df, types), types),
        expected,
    )


def test_ingestion_quarantines_malformed_input_and_is_idempotent(spark, tmp_path, out):
    landing_dir = tmp_path / "landing"
    quoted = LINE.replace("Red", '"R, ""e"" d"')
    unclosed = LINE.replace("Yes", '"Yes')
    inner_cr = LINE.replace("Red", "R\red")
    write_export(
        landing_dir,
        "1.csv",
        HEADER,
        quoted,
        "\r",
        unclosed,
        LINE + ",x",
        inner_cr + "\r",
    )
    write_export(landing_dir, "2.csv", "brand,color", "Kia,Red")
    first_load = index_by_key(
        ingestion.ingest_export_folder(spark, str(landing_dir), out), "line_no", "color"
    )
    assert first_load == {2: 'R, "e" d', 6: "R\red"}

    write_export(landing_dir / "later", "cars.csv", HEADER, LINE, LINE)
    for _ in range(2):
        assert ingestion.ingest_export_folder(spark, str(landing_dir), out).count() == 4
    job = ExportIngestion(spark, out)
    assert job.files.read().count() == 3
    assert {tuple(row.values())[:3] for row in collect_rows(job.quarantine.read())} == {
        (1, 4, "unclosed_quote"),
        (1, 5, "wrong_field_count"),
        (2, 1, "absent_fields"),
    }


def test_zero_byte_files_are_quarantined_once(spark, tmp_path, out):
    landing_dir = tmp_path / "with space"
    write_export(landing_dir, "7.csv")
    assert ingestion.ingest_export_folder(spark, str(landing_dir), out).count() == 0
    write_export(landing_dir / "später 100%", "full one.csv", HEADER, LINE)
    write_export(landing_dir / "später 100%", "blank.csv")
    for _ in range(2):
        assert ingestion.ingest_export_folder(spark, str(landing_dir), out).count() == 1
    quarantined = index_by_key(ExportIngestion(spark, out).quarantine.read(), "file_id")
    assert (
        7 in quarantined
        and [row["reason"] for row in quarantined.values()] == ["empty_file"] * 2
    )
    assert {row["detail"].split("/")[-1] for row in quarantined.values()} == {
        "7.csv",
        "blank.csv",
    }


def test_same_filename_in_different_directories_gets_distinct_ids(spark, tmp_path):
    landing_dir = tmp_path / "with space"
    for subdir, filename in [
        ("", "1.csv"),
        ("", "01.csv"),
        ("mon", "1.csv"),
        ("tue", "1.csv"),
    ]:
        write_export(landing_dir / subdir, filename, HEADER, LINE)
    rows_by_file_id = index_by_key(
        ingestion.ingest_export_folder(spark, str(landing_dir)), "file_id"
    )
    assert len(rows_by_file_id) == 4 and 1 in rows_by_file_id


def test_schema_check_scans_archive_once_without_shuffling_lines(spark, small):
    plan = physical_plan(ingestion.file_schema_check(spark, small))
    assert plan.count("FileScan") == 1
    assert "Exchange" not in plan[plan.index("partial_count") : plan.index("Generate")]


def test_documents_load_losslessly_and_feed_downstream_jobs(
    spark, small, tmp_path, out
):
    listings = collect_rows(read_stored_table("sf0.001", "listings"))
    records = [
        {k: v for k, v in reversed(row.items()) if v is not None} for row in listings
    ]
    documents = [json.dumps({"_id": "x", **row}, default=str) for row in records]
    export_dir = tmp_path / "export"
    write_export(export_dir, "a.json", *documents[:300])
    write_export(export_dir, "b.json", *documents[300:])
    loaded_df = ingestion.ingest_document_folder(spark, str(export_dir), out)
    assert_same_rows(loaded_df.drop("broken_rules"), listings)
    report = Journal(spark, f"{out}/report").latest()
    assert (report["document_count"], set(report["fields"])) == (
        800,
        {"_id", *listings[0]},
    )
    cleaned_df = clean_listings(
        spark, "unused", source=str(export_dir), source_format="json"
    )
    assert_same_rows(cleaned_df, run_sql(small, CLEAN_LISTINGS))


def test_documents_are_counted_and_written_in_one_pass(
    spark, monkeypatch, tmp_path, out
):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(batch.num_rows)
            yield batch

    def with_row_counter(read_fn):
        def wrapper(*args, **kwargs):
            df = read_fn(*args, **kwargs)
            return df.mapInArrow(count_rows, df.schema)

        return wrapper

    monkeypatch.setattr(ingestion, "read_table", with_row_counter(read_table))
    monkeypatch.setattr(Table, "read", with_row_counter(Table.read))
    write_export(
        tmp_path / "export",
        "a.json",
        *(json.dumps({"listing_id": n}) for n in range(5)),
    )
    ingestion.ingest_document_folder(spark, str(tmp_path / "export"), out)
    assert (
        rows_scanned.value
        == Journal(spark, f"{out}/report").latest()["document_count"]
        == 5
    )


@pytest.mark.parametrize("source_format", ["json", "csv", "parquet"])
@pytest.mark.parametrize("copies", [0, 2])
def test_report_matches_table_for_edge_case_documents(
    spark, tmp_path, out, source_format, copies
):
    listings = [
        {
            "listing_id": 1,
            "price_usd": 9000.0,
            "make_year": 2019,
            "accidents_reported": 0,
        },
        {
            "listing_id": 1,
            "price_usd": NAN,
            "make_year": 1899,
            "accidents_reported": -1,
        },
        {"price_usd": 0.0, "make_year": 2026, "brand": ""},
        {"listing_id": 2},
    ]
    export_dir = str(tmp_path / "export")
    source_df = read_table(
        spark, add_rows(tmp_path, "listings", listings * copies), "listings"
    )
    source_df.repartition(3).write.save(export_dir, source_format, header=True)
    loaded_df = ingestion.ingest_document_folder(
        spark, export_dir, out, source_format=source_format
    )
    report = Journal(spark, f"{out}/report").latest()
    assert report["document_count"] == loaded_df.count() == 4 * copies
    assert report["range_rules"] == collect_rows(
        count_rule_violations(loaded_df, RANGE_RULES)
    )


def test_malformed_document_fails_load_without_creating_table(spark, tmp_path, out):
    write_export(tmp_path / "export", "a.json", '{"listing_id": 1}', '{"listing_id": ')
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        ingestion.ingest_document_folder(spark, str(tmp_path / "export"), out)
    assert not Table(spark, f"{out}/listings").exists()
    assert not Journal(spark, f"{out}/report").latest()


def test_line_numbers_are_preserved_across_input_splits(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", "2000")
    lines = [
        LINE.replace("1500", str(line_no)) if line_no % 7 else ""
        for line_no in range(2, 400)
    ]
    write_export(tmp_path, "1.csv", HEADER, *lines)
    loaded_df = ingestion.ingest_export_folder(spark, str(tmp_path))
    assert len(loaded_df.inputFiles()) > 5
    assert index_by_key(loaded_df, "line_no", "engine_cc") == {
        n: n for n in range(2, 400) if n % 7
    }


def test_fresh_snapshot_is_served_without_reading_source(spark, small, out):
    def read_unavailable_source():
        raise ConnectionError("the source is down")

    def read_source():
        return read_table(spark, small, "listings")

    snapshot = Snapshot(spark, out, RANGE_RULES)
    first_load = snapshot.load(read_source, at())
    assert first_load.flagged_rows > 0
    with pytest.raises(ConnectionError):
        snapshot.load(read_unavailable_source, at(hours=24))
    cached_load = snapshot.load(read_unavailable_source, at(hours=24, microseconds=-1))
    assert (cached_load.origin, cached_load.rows.count()) == (
        "snapshot",
        first_load.row_count,
    )
    snapshot.clear()
    assert snapshot.load(read_source, at(hours=1)).origin == "source"


def test_load_fails_on_missing_column(spark, tmp_path):
    without_color = read_stored_table("sf0.001", "listings").drop_columns("color")
    data_dir = add_rows(tmp_path, "listings", without_color)
    with pytest.raises(SchemaError, match="color"):
        ingestion.load_listings_snapshot(spark, data_dir)


def test_content_hash_detects_changes_and_ignores_row_order(spark, tmp_path):
    a = {"brand": "A", "color": "x", "price_usd": 1.0}
    b = {"brand": "B", "price_usd": 3.0}
    daily_batches = [
        [a, b],
        [b, a],
        [a],
        [a, b, b, b],
        [a, {**b, "color": ""}],
        [{**a, "brand": "B"}, {**b, "brand": "A"}],
        [a, {"transmission": "B", "price_usd": 3.0}],
        [{**a, "brand": "x", "color": "A"}, b],
        [{**a, "price_usd": NAN}],
    ]
    rows = [
        {**row, "listing_id": 10 * day + i, "ingested_at": at(days=day)}
        for day, listings in enumerate(daily_batches)
        for i, row in enumerate(listings)
    ]
    data_dir = add_rows(tmp_path, "listings", rows)
    by_date = index_by_key(ingestion.table_fingerprint(spark, data_dir), "ingest_date")
    fingerprints = [by_date[day] for day in sorted(by_date)]
    assert fingerprints[0] | {"ingest_date": None} == fingerprints[1] | {
        "ingest_date": None
    }
    assert len({row["content_hash"] for row in fingerprints}) == len(daily_batches) - 1
    assert (
        fingerprints[0]["stats_hash"]
        == fingerprints[5]["stats_hash"]
        != fingerprints[3]["stats_hash"]
    )
    assert [
        (fingerprints[i]["price_mean"], fingerprints[i]["price_std"]) for i in (2, 3, 8)
    ] == [
        (1.0, 0.0),
        (2.5, pytest.approx(1.0)),
        (None, None),
    ]


@pytest.fixture
def arrivals(tmp_path):
    hours = [-9.5, -8, -3, -2.5]
    rows = [
        {"listing_id": i, "ingested_at": at(hours=hour), "price_usd": hour}
        for i, hour in enumerate(hours)
    ]
    return add_rows(tmp_path, "listings", rows)


def test_changes_trigger_at_most_once_in_six_hours(spark, arrivals, out):
    checks = index_by_key(
        ingestion.refresh_on_change(spark, arrivals, out, hours_back=10), "checked_at"
    )
    sorted_checks = [checks[time] for time in sorted(checks)]
    assert [check["decision"] for check in sorted_checks] == [
        *(
            "empty",
            "first",
            "cooling",
            "unchanged",
            "unchanged",
            "unchanged",
            "unchanged",
        ),
        *("trigger", "cooling", "unchanged", "unchanged"),
    ]
    assert [check["row_count"] for check in sorted_checks] == [
        0,
        1,
        2,
        2,
        2,
        2,
        2,
        3,
        4,
        4,
        4,
    ]
    assert len({check["fingerprint"] for check in sorted_checks}) == 5
    trigger_times = [check["last_trigger_at"] for check in sorted_checks]
    assert trigger_times == [None, *[at(hours=-9)] * 6, *[at(hours=-3)] * 4]
    requests = ingestion.get_listings_watcher(spark, out).requests
    assert requests.length() == 2
    expected_reasons = ["row_count_changed", "content_changed", "statistics_changed"]
    assert requests.latest()["reasons"] == expected_reasons


def test_change_detection_resumes_and_supports_forced_refresh(spark, arrivals, out):
    ingestion.refresh_on_change(spark, arrivals, out, now=at(hours=-5), hours_back=5)
    assert_same_rows(
        ingestion.refresh_on_change(spark, arrivals, out, hours_back=10),
        ingestion.refresh_on_change(spark, arrivals, hours_back=10),
    )
    with pytest.raises(ValueError, match="later than the last"):
        ingestion.refresh_on_change(spark, arrivals, out, force=True)
    forced_df = ingestion.refresh_on_change(
        spark, arrivals, out, now=at(hours=1), hours_back=0, force=True
    )
    assert index_by_key(forced_df, "decision", "last_trigger_at") == {
        "forced": at(hours=1)
    }
    assert ingestion.get_listings_watcher(spark, out).requests.length() == 3
