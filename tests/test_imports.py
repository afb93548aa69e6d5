"""Tests for CSV ingestion. The malformed files and lines are synthetic."""

import gzip

import pytest

from cardlens.plans import corrections
from cardlens.plans.imports import import_deliveries
from cardlens.schema import ARCHIVE_TABLE
from cardlens.sources.deliveries import archived_file_id, restore_files
from tests.interrupting import stopped_before
from tests.tables import (
    CSV_HEADER,
    make_archive_records,
    collect_column,
    make_csv_line,
    collect_sorted_rows,
    make_table_df,
)


@pytest.fixture
def staging(warehouse):
    return warehouse.table("staging")


@pytest.fixture
def quarantine(warehouse):
    return warehouse.table("quarantine")


def test_missing_source_fails_before_any_write(
    warehouse, staging, quarantine, tmp_path
):
    with pytest.raises(FileNotFoundError):
        import_deliveries(str(tmp_path / "absent"), staging, quarantine)
    assert warehouse.tables() == []


def test_every_line_is_loaded_or_quarantined_with_source_file_and_reason(
    staging, quarantine, tmp_path
):
    valid_line = make_csv_line(merchant='Lee, Fox and "Co"', job="NA", city="")
    reason_by_invalid_line = {
        "": "empty_line",
        '1,"cut': "malformed",
        valid_line + ",": "wrong_width",
        CSV_HEADER: "bad_number",
    }
    (tmp_path / "mixed.csv").write_text(
        "\r\n".join([CSV_HEADER, *reason_by_invalid_line, valid_line]),
        encoding="utf-8-sig",
    )
    (tmp_path / "wide.csv").write_text(f"{CSV_HEADER},extra\n{valid_line}\n")

    assert import_deliveries(str(tmp_path), staging, quarantine) == (1, 6)
    assert collect_sorted_rows(staging.read(), "merchant", "job", "city") == [
        ('Lee, Fox and "Co"', "NA", None)
    ]
    actual = {
        (path.rsplit("/")[-1], line, reason)
        for path, reason, line, _ in quarantine.read().collect()
    }
    bad_header_rows = {
        ("wide.csv", line, "bad_header") for line in (f"{CSV_HEADER},extra", valid_line)
    }
    assert actual == bad_header_rows | {
        ("mixed.csv", *entry) for entry in reason_by_invalid_line.items()
    }


def test_reimport_appends_duplicate_rows(staging, quarantine, tmp_path):
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress(f"{CSV_HEADER}\n{make_csv_line()}\n".encode())
    )
    for _ in range(2):
        import_deliveries(str(tmp_path), staging, quarantine)
    assert staging.read().count() == 2


def test_only_first_line_is_header_when_file_spans_partitions(
    staging, quarantine, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    (tmp_path / "headless.csv").write_text(
        "\n".join(make_csv_line(zip=i // 2) for i in range(200))
    )
    assert import_deliveries(str(tmp_path), staging, quarantine) == (199, 0)
    assert sorted(collect_column(staging.read(), "zip")) == [
        i // 2 for i in range(1, 200)
    ]


def test_restore_splits_large_delivery_into_ordered_parts_without_extra_lines(
    spark, tmp_path, many_partitions
):
    lines = [CSV_HEADER, *(make_csv_line(zip=i) for i in range(25))]
    archive_df = make_table_df(
        spark, ARCHIVE_TABLE, make_archive_records({3: lines})
    ).repartition(4)
    restore_files(archive_df, str(tmp_path / "restored"), lines_per_part=10)
    parts = [
        path.read_text().splitlines()
        for path in sorted(tmp_path.glob("restored/*/*/part-*"))
    ]
    assert parts == [lines[:9], lines[9:19], lines[19:]]


@pytest.mark.parametrize("lines_per_part", [4, 1000])
def test_each_line_is_processed_once_regardless_of_part_size(
    spark, staging, quarantine, tmp_path, lines_per_part
):
    lines = [make_csv_line(zip=i) for i in range(10)]
    lines_by_file = {
        1: [CSV_HEADER, *lines, ""],
        2: [f"{CSV_HEADER},extra", *lines],
        3: [None, *lines],
    }
    archive_df = make_table_df(
        spark, ARCHIVE_TABLE, make_archive_records(lines_by_file)
    )
    source = restore_files(
        archive_df, str(tmp_path / "restored"), lines_per_part=lines_per_part
    )
    assert import_deliveries(source, staging, quarantine).loaded == 10
    rejected = [
        (1, ""),
        *(
            (file_id, line)
            for file_id in (2, 3)
            for line in lines_by_file[file_id]
            if line
        ),
    ]
    assert collect_sorted_rows(
        quarantine.read(), archived_file_id("source_file"), "line"
    ) == sorted(rejected)


def test_retrying_failed_import_does_not_duplicate_quarantined_rows(
    staging, quarantine, tmp_path
):
    (tmp_path / "one.csv").write_text(
        "\n".join([CSV_HEADER, make_csv_line(), "cut,short", "cut,short"])
    )
    with stopped_before("append", "staging"):
        import_deliveries(str(tmp_path), staging, quarantine)
    import_deliveries(str(tmp_path), staging, quarantine)
    assert (staging.read().count(), quarantine.read().count()) == (1, 2)


def test_hidden_file_skipped_by_spark_is_reported(staging, quarantine, tmp_path):
    (tmp_path / "late").mkdir()
    for name in ("a.csv", "late/_b.csv"):
        (tmp_path / name).write_text(f"{CSV_HEADER}\n{make_csv_line()}")
    assert import_deliveries(str(tmp_path), staging, quarantine) == (1, 1)
    assert collect_sorted_rows(quarantine.read(), "source_file", "reason") == [
        (f"file:{tmp_path}/late/_b.csv", "hidden_file")
    ]


def test_latest_correction_stays_current_after_original_line_is_resent(
    spark, warehouse
):
    row_overrides = [
        {},
        {"amt": 12},
        {"amt": 12, "is_fraud": 1},
        {"amt": None, "job": "pilot"},
        {},
        {"trans_num": None},
    ]
    archive_df = make_table_df(
        spark,
        ARCHIVE_TABLE,
        make_archive_records(
            {
                1: [
                    CSV_HEADER,
                    *(make_csv_line(**overrides) for overrides in row_overrides),
                ]
            }
        ),
    )
    versions = collect_sorted_rows(
        corrections.track_corrections(archive_df, warehouse),
        "version_no",
        "change",
        "deliveries",
    )
    assert versions == [
        (1, "new", 2),
        (2, "amount", 1),
        (3, "label", 1),
        (4, "both", 1),
    ]
    assert collect_sorted_rows(
        warehouse.table(corrections.CURRENT_TABLE).read(), "amt", "job"
    ) == [(None, "pilot")]
    assert collect_column(
        warehouse.table(corrections.UNUSABLE_LINES_TABLE).read(), "reason"
    ) == ["no_number"]
