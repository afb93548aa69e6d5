"""Tests for streaming jobs with late data and failures between a micro-batch write and its checkpoint commit."""

from datetime import datetime, timedelta
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException

from cardlens.plans.imports import REJECTED_LINES_TABLE, import_deliveries
from cardlens.plans.refresh import REJECTED_ROWS_TABLE
from cardlens.quality.star import require_valid_keys
from cardlens.schema import ARCHIVE_TABLE, DATE_TABLE, FACT_TABLE, STAGING_TABLE
from cardlens.sources.deliveries import restore_files
from cardlens.sources.warehouse import Table
from cardlens.star.model import Star
from cardlens.streaming import deduplication, loading, monitors, sinks
from cardlens.streaming.inputs import replay_staging, watch_deliveries, watch_staging
from cardlens.streaming.queries import stream_hourly_kpis
from tests.tables import (
    CSV_HEADER,
    make_archive_records,
    collect_column,
    make_csv_line,
    collect_rows,
    collect_sorted_rows,
    make_staging_df,
    make_star,
    make_table_df,
)


@pytest.fixture
def run(monkeypatch):
    """Run a stream to completion. With ``fail_after``, inject a failure after that table is written, then restart."""
    original_replace_partitions = Table.replace_partitions

    def run_stream(start_query, fail_after=None):
        def write_then_fail(table, *args):
            original_replace_partitions(table, *args)
            if table.name.endswith(f".{fail_after}"):
                raise InterruptedError

        if fail_after:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="InterruptedError"
            ):
                patch.setattr(Table, "replace_partitions", write_then_fail)
                start_query().awaitTermination()
        start_query().awaitTermination()

    return run_stream


@pytest.fixture
def feed(spark, warehouse, tmp_path, run):
    """Append staging rows to the source directory and run a streaming job to process them."""

    def append_and_process(job, *changes, fail_after=None, **options):
        make_staging_df(spark, *changes).write.mode("append").parquet(str(tmp_path))
        run(
            lambda: job(watch_staging(spark, str(tmp_path)), warehouse, **options),
            fail_after,
        )

    return append_and_process


def at(clock: str, **changes) -> dict:
    return {"trans_datetime": f"2019-03-10 {clock}:00", "trans_num": clock, **changes}


def test_each_file_is_imported_exactly_once(spark, warehouse, tmp_path, run):
    for file_name, fail_after in (("first.csv", None), ("copy.csv", STAGING_TABLE)):
        # The last line is a synthetic, intentionally malformed record.
        (tmp_path / file_name).write_text(
            "\n".join([CSV_HEADER, make_csv_line(), "cut,short"])
        )
        run(
            lambda: loading.import_deliveries(
                watch_deliveries(spark, str(tmp_path)), warehouse
            ),
            fail_after,
        )
    for table_name in (STAGING_TABLE, REJECTED_LINES_TABLE):
        source_files = collect_column(warehouse.table(table_name).read(), "source_file")
        assert sorted(path.rsplit("/")[-1] for path in source_files) == [
            "copy.csv",
            "first.csv",
        ]


def test_delivery_part_files_can_span_micro_batches(spark, warehouse, tmp_path, run):
    lines_by_delivery = {
        1: [CSV_HEADER, *[make_csv_line()] * 3],
        2: [f"{CSV_HEADER},extra", *[make_csv_line()] * 3],
    }
    archive_df = make_table_df(
        spark, ARCHIVE_TABLE, make_archive_records(lines_by_delivery)
    )
    source_path = restore_files(
        archive_df, str(tmp_path / "an inbox"), lines_per_part=3
    )
    run(
        lambda: loading.import_deliveries(
            watch_deliveries(spark, source_path, files_per_batch=1), warehouse
        )
    )
    assert [
        warehouse.table(name).read().count()
        for name in (STAGING_TABLE, REJECTED_LINES_TABLE)
    ] == [3, 4]


def test_streaming_and_batch_imports_share_target_tables(
    spark, warehouse, tmp_path, run
):
    (tmp_path / "one.csv").write_text("\n".join([CSV_HEADER, make_csv_line(), ","]))
    tables = [warehouse.table(name) for name in (STAGING_TABLE, REJECTED_LINES_TABLE)]
    import_deliveries(str(tmp_path), *tables)
    run(
        lambda: loading.import_deliveries(
            watch_deliveries(spark, str(tmp_path)), warehouse
        )
    )
    import_deliveries(str(tmp_path), *tables)
    assert spark.table(tables[0].name).count() == 3


def test_streaming_load_keeps_surrogate_keys_stable(warehouse, feed):
    feed(loading.load_star, {}, {"street": None})
    initial_customers = collect_rows(Star.stored_in(warehouse).customers)
    feed(
        loading.load_star,
        {"first_name": "ADA "},
        at("02:30", first_name="Bo"),
        fail_after=FACT_TABLE,
    )

    star = Star.stored_in(warehouse)
    require_valid_keys(star)
    assert set(initial_customers) < set(collect_rows(star.customers))
    assert (star.customers.count(), star.merchants.count(), star.dates.count()) == (
        2,
        1,
        2,
    )
    assert sorted(
        collect_column(star.facts_with(customer=["first_name"]), "first_name")
    ) == ["Ada", "Ada", "Bo"]
    assert warehouse.table(REJECTED_ROWS_TABLE).read().count() == 1


def test_deduplicate_drops_duplicates_and_keeps_corrections(warehouse, feed):
    missing_trans_num = {"trans_num": None}
    feed(deduplication.deduplicate, {}, {}, {"amt": None}, missing_trans_num)
    feed(
        deduplication.deduplicate,
        {},
        {"amt": None},
        {"amt": 11},
        missing_trans_num,
        fail_after=deduplication.DISTINCT_TABLE,
    )
    assert collect_sorted_rows(
        warehouse.table(deduplication.DISTINCT_TABLE).read(), "amt"
    ) == [(None,), ("10.00",), ("11.00",)]
    assert warehouse.table(deduplication.MISSING_TRANS_NUM_TABLE).read().count() == 2


def test_late_row_updates_hourly_kpis(spark, warehouse, feed):
    feed(monitors.track_hourly_kpis, at("02:59"), at("23:00"))
    feed(
        monitors.track_hourly_kpis,
        at("02:00", is_fraud=1),
        fail_after="hourly_kpis_revisions",
    )
    table = monitors.get_hourly_kpi_table(warehouse)
    assert collect_sorted_rows(spark.table(table.name)) == collect_sorted_rows(
        table.read()
    )
    assert collect_sorted_rows(table.read()) == [
        ("2019-03-10 02:00:00", 2, "20.00", 1, "10.00", "50.00"),
        ("2019-03-10 23:00:00", 1, "10.00", 0, "0.00", "0.00"),
    ]


def test_alerts_reuse_initial_baseline_after_restart(spark, warehouse, feed):
    job = monitors.alert_on_anomalies
    feed(
        job,
        {"amt": 13},
        {"amt": 99, "category": "new"},
        history=make_star(spark, {"amount": 9}, {"amount": 11}),
    )
    feed(
        job,
        {"amt": 14, "category": "GROCERY"},
        history=make_star(spark),
        fail_after=monitors.ALERTS_TABLE,
    )
    assert collect_rows(
        warehouse.table(monitors.ALERTS_TABLE).read(), "category", "z_score"
    ) == [("GROCERY", 4.0)]


def test_late_row_merges_adjacent_bursts(warehouse, feed):
    burst_table = monitors.get_burst_table(warehouse)
    feed(
        monitors.track_card_bursts,
        *map(at, ["01:40", "01:50", "02:00", "03:00", "03:10", "03:20", "03:51"]),
    )
    assert collect_column(burst_table.read(), "txns") == [3, 3]
    feed(
        monitors.track_card_bursts,
        at("02:30"),
        at("01:50", amt=70),
        fail_after="card_bursts_revisions",
    )
    assert collect_rows(burst_table.read()) == [
        (1, "2019-03-10 01:40:00", "2019-03-10 03:20:00", 7, "70.00")
    ]


def test_multi_day_burst_merges_new_rows_at_start_middle_and_end(warehouse, feed):
    def at_offset(minutes):
        return {
            "trans_datetime": str(datetime(2019, 3, 1) + timedelta(minutes=minutes)),
            "trans_num": str(minutes),
        }

    feed(
        monitors.track_card_bursts, *map(at_offset, range(0, 7201, 30)), at_offset(7260)
    )
    feed(
        monitors.track_card_bursts,
        at_offset(4321),
        at_offset(7230),
        fail_after="card_bursts_revisions",
    )
    feed(monitors.track_card_bursts, at_offset(-30))
    expected = [(1, "2019-02-28 23:30:00", "2019-03-06 01:00:00", 245, "10.00")]
    assert collect_rows(monitors.get_burst_table(warehouse).read()) == expected
    monitors.get_burst_table(warehouse).compact()
    assert collect_rows(monitors.get_burst_table(warehouse).read()) == expected


@pytest.mark.parametrize(
    ("job", "history"),
    [
        (monitors.track_card_bursts, ["card_activity", "card_bursts_revisions"]),
        (
            monitors.track_fraud_spikes,
            ["merchant_activity", "merchant_fraud_spikes_revisions"],
        ),
        (loading.load_star, [DATE_TABLE]),
    ],
    ids=["bursts", "spikes", "star"],
)
def test_batch_with_very_late_row_does_not_scan_intervening_days(
    warehouse, feed, job, history
):
    feed(job, *(at(clock, is_fraud=1) for clock in ("10:00", "10:10", "10:20")))
    for table_name in history:
        assert (paths := warehouse.table(table_name).read().inputFiles())
        for path in paths:
            # Intentionally corrupt the file so that any batch that reads it fails.
            Path(urlparse(path).path).write_text("not Parquet")
    feed(
        job,
        {"trans_datetime": "2019-01-05 12:00:00"},
        {"trans_datetime": "2019-03-12 12:00:00"},
    )


def test_late_non_fraud_rows_retract_fraud_spike(warehouse, feed):
    spike_table = monitors.get_spike_table(warehouse)
    feed(monitors.track_fraud_spikes, at("05:00", is_fraud=1), at("05:59", is_fraud=1))
    assert collect_column(spike_table.read(), "merchant") == ["Fox, Inc"] * 4
    late_rows = [at("06:00", merchant="FOX, INC")] * 18 + [at("12:00")]
    feed(
        monitors.track_fraud_spikes,
        *late_rows,
        fail_after="merchant_fraud_spikes_revisions",
    )
    assert collect_sorted_rows(
        spike_table.read(), "window_start", "merchant", "txns"
    ) == [
        ("2019-03-09 06:00:00", "Fox, Inc", 2),
        ("2019-03-09 12:00:00", "FOX, INC", 20),
    ]


def test_compaction_preserves_current_rows_and_allows_latest_batch_retry(
    spark, warehouse
):
    table = sinks.MergeOnReadTable(warehouse, "totals", ["id"])

    def run_batch(batch_id, scope_range, upsert_range):
        table.replace_within(
            spark.range(*scope_range),
            spark.range(*upsert_range).selectExpr("id", f"{batch_id} AS value"),
            batch_id,
        )

    batches = [(0, (0, 5), (0, 5)), (1, (0, 2), (1, 2)), (2, (1, 3), (2, 3))]
    for batch in batches:
        run_batch(*batch)
    table.compact()
    assert sinks.list_batch_ids(table.revisions) == [1, 2]
    assert collect_sorted_rows(spark.table(table.name)) == [(2, 2), (3, 0), (4, 0)]
    run_batch(*batches[-1])
    assert collect_sorted_rows(table.read()) == [(2, 2), (3, 0), (4, 0)]


def test_stream_with_lost_checkpoint_does_not_overwrite_existing_batches(
    spark, warehouse
):
    table = warehouse.table("numbers")
    for batch_id in (0, 1):
        sinks.write_batch(table, spark.range(2), batch_id)
    with pytest.raises(RuntimeError, match="another checkpoint"):
        sinks.write_batch(table, spark.range(9), 0)
    assert table.read().count() == 4


def test_replay_reads_all_rows_of_multi_file_table(spark, tmp_path):
    make_staging_df(spark, *[{}] * 40).repartition(5).write.parquet(
        str(tmp_path / f"{STAGING_TABLE}.parquet")
    )
    assert collect_column(stream_hourly_kpis(spark, str(tmp_path)), "txns") == [40]


@pytest.mark.parametrize("stored_files", [1, 5])
def test_replay_stops_and_resumes_in_bounded_batches(
    spark, warehouse, tmp_path, monkeypatch, stored_files
):
    monkeypatch.setattr("cardlens.streaming.inputs.BATCH_BYTES", 1)
    make_staging_df(spark, *[{}] * 40).repartition(stored_files).write.parquet(
        str(tmp_path / "staged")
    )
    batch_sizes_by_run = []

    def start_counting_query(stream_df):
        batch_sizes_by_run.append([])
        checkpoint_dir = warehouse.job_folder("counting")
        return sinks.start_stream(
            stream_df,
            lambda batch_df, _: batch_sizes_by_run[-1].append(batch_df.count()),
            checkpoint_dir,
            every=None,
        )

    replay_staging(spark.read.parquet(str(tmp_path / "staged")), start_counting_query)
    assert [len(batch_sizes) for batch_sizes in batch_sizes_by_run] == [
        stored_files
    ] * 3
    assert sum(map(sum, batch_sizes_by_run)) == 40
