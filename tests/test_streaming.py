"""Test that streams and incremental loads match a single batch run, even after failures."""

import random
import shutil
from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException

from tests import brute_force
from tests.awkward import line
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    read_input_rows,
    settings,
    write_input,
)
from tillroll.plans import streams, streams_sql
from tillroll.plans.lines_sql import SALE_LINES
from tillroll.plans.regression_sql import INVOICE_TOTALS
from tillroll.plans.segmentation_sql import CUSTOMER_TOTALS
from tillroll.plans.summaries_sql import COUNTRY_SUMMARY
from tillroll.retail.subsets import read_subsets, subset
from tillroll.sources.tables import read_lines, stream_table
from tillroll.streaming import store
from tillroll.streaming.loads import (
    refresh_country_summary,
    read_invoices,
    upsert_invoices,
)
from tillroll.streaming.streams import (
    MONTHLY_REVENUE,
    route_lines,
    track_monthly_revenue,
    read_tracked_table,
)

MAX_FILE_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
SQL_BY_STREAM = {
    streams.stream_route_lines: streams_sql.SUBSET_TOTALS,
    streams.stream_monthly_revenue: streams_sql.MONTHLY_REVENUE_BY_COUNTRY,
    streams.stream_customer_rfm: CUSTOMER_TOTALS,
}


@pytest.fixture
def arrivals(awkward_data):
    """Shuffle the edge-case invoice lines into three batches so that most arrive late."""
    lines = read_input_rows(awkward_data, "invoice_lines")
    random.Random(5).shuffle(lines)
    return [lines[:100], lines[100:300], lines[300:]]


@contextmanager
def crash(monkeypatch, after_recording):
    """Inject a simulated failure just before or after a load is committed and expect it to raise."""
    original_record = store.VersionedTableStore.record

    def record_with_failure(self, load_id):
        if after_recording:
            original_record(self, load_id)
        raise RuntimeError("made-up crash")

    with monkeypatch.context() as patch:
        patch.setattr(store.VersionedTableStore, "record", record_with_failure)
        with pytest.raises(
            (RuntimeError, StreamingQueryException), match="made-up crash"
        ):
            yield


def assert_selected_columns_match_sql(df, data_dir, sql):
    assert_matches_sql(df, data_dir, f"SELECT {', '.join(df.columns)} FROM ({sql})")


@pytest.mark.parametrize("job", SQL_BY_STREAM)
def test_restarted_stream_processes_only_new_files(spark, tmp_path, arrivals, job):
    for batch_index, lines in enumerate(arrivals):
        data_dir = write_input(tmp_path, "invoice_lines", lines, batch_index)
        assert_matches_sql(
            job(spark, data_dir, f"{tmp_path}/out"), data_dir, SQL_BY_STREAM[job]
        )
    assert_matches_sql(
        job(spark, data_dir, f"{tmp_path}/out"), data_dir, SQL_BY_STREAM[job]
    )


@pytest.mark.parametrize(
    "job", [streams.stream_monthly_revenue, streams.stream_customer_rfm]
)
def test_batch_replay_is_idempotent(spark, tmp_path, arrivals, monkeypatch, job):
    monkeypatch.setattr(store, "MERGE_FAN_IN", 2)
    for batch_index, lines in enumerate(arrivals):
        data_dir = write_input(tmp_path, "invoice_lines", lines, batch_index)
        with crash(monkeypatch, after_recording=batch_index == 1):
            job(spark, data_dir, f"{tmp_path}/out")
        assert_matches_sql(
            job(spark, data_dir, f"{tmp_path}/out"), data_dir, SQL_BY_STREAM[job]
        )


def test_running_stream_processes_one_new_file_per_batch(spark, tmp_path, arrivals):
    data_dir = write_input(tmp_path, "invoice_lines", arrivals[0])
    output_dir = f"{tmp_path}/out"
    lines = stream_table(spark, data_dir, "invoice_lines", max_bytes_per_batch=1)
    query = track_monthly_revenue(lines, output_dir, interval="100 milliseconds")
    try:
        query.processAllAvailable()
        for batch_index in (1, 2):
            write_input(
                tmp_path / "staged", "invoice_lines", arrivals[batch_index], batch_index
            )
            relative_path = f"invoice_lines.parquet/part-{batch_index}.parquet"
            (tmp_path / relative_path).hardlink_to(tmp_path / "staged" / relative_path)
        query.processAllAvailable()
    finally:
        query.stop()
    assert spark.read.parquet(f"{output_dir}/monthly_revenue/loads").count() == 3
    totals_df = read_tracked_table(spark, output_dir, MONTHLY_REVENUE)
    assert_matches_sql(totals_df, data_dir, streams_sql.MONTHLY_REVENUE_BY_COUNTRY)


def test_each_csv_file_is_ingested_once(spark, tmp_path, sample_data):
    files = read_input_rows(sample_data, "csv_files")
    for batch_index, new_files in enumerate([files[40:], files[:40], []]):
        data_dir = write_input(tmp_path, "csv_files", new_files, batch_index)
        result = streams.stream_csv_ingest(spark, data_dir, f"{tmp_path}/out")
    expected = []
    for file in files:
        if lines := list(brute_force.parse_csv_lines(file["file_bytes"])):
            null_counts = [
                sum(row[column] is None for row in lines)
                for column in ("invoice_date", "customer_id")
            ]
            priced_lines = [
                row for row in lines if None not in (row["quantity"], row["price"])
            ]
            revenue = (
                sum(row["quantity"] * row["price"] for row in priced_lines)
                if priced_lines
                else None
            )
            expected.append((file["file_id"], len(lines), *null_counts, revenue))
    assert_same_rows(result, expected)


def upsert_and_read(lines, load_id, folder):
    upsert_invoices(lines, load_id, folder)
    return read_invoices(lines.sparkSession, folder)


SQL_BY_LOADER = {
    upsert_and_read: INVOICE_TOTALS,
    refresh_country_summary: COUNTRY_SUMMARY,
}


@pytest.mark.parametrize("apply", SQL_BY_LOADER)
def test_tables_are_current_after_every_load(
    spark, tmp_path, arrivals, monkeypatch, apply
):
    monkeypatch.setattr(store, "MERGE_FAN_IN", 2)
    for batch_index, lines in enumerate([[], *arrivals]):
        cumulative_dir = write_input(
            tmp_path / "all", "invoice_lines", lines, batch_index
        )
        batch_df = read_lines(
            spark, write_input(tmp_path / "inbox", "invoice_lines", lines)
        )
        assert_selected_columns_match_sql(
            apply(batch_df, str(batch_index), f"{tmp_path}/out"),
            cumulative_dir,
            SQL_BY_LOADER[apply],
        )
    assert_selected_columns_match_sql(
        apply(batch_df, "1", f"{tmp_path}/out"), cumulative_dir, SQL_BY_LOADER[apply]
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("apply", SQL_BY_LOADER)
def test_interrupted_load_is_applied_exactly_once(
    spark, tmp_path, awkward_data, arrivals, monkeypatch, apply
):
    first_df, second_df, third_df = (
        read_lines(
            spark, write_input(tmp_path / str(batch_index), "invoice_lines", lines)
        )
        for batch_index, lines in enumerate(arrivals)
    )
    output_dir = f"{tmp_path}/out"
    apply(first_df, "first", output_dir)
    with crash(monkeypatch, after_recording=False):
        apply(second_df, "second", output_dir)
    apply(third_df, "third", output_dir)
    with crash(monkeypatch, after_recording=True):
        apply(second_df, "second", output_dir)
    assert_selected_columns_match_sql(
        apply(second_df, "second", output_dir), awkward_data, SQL_BY_LOADER[apply]
    )


def test_all_subsets_share_one_query_and_checkpoint(spark, awkward_data, tmp_path):
    streams.stream_route_lines(spark, awkward_data, str(tmp_path))
    assert [path.name for path in (tmp_path / "_checkpoints").iterdir()] == [
        "line_subsets"
    ]
    sales_df = subset(read_subsets(spark, str(tmp_path)), "sales")
    assert_matches_sql(sales_df, awkward_data, SALE_LINES)


def measure_stage_memory(spark, query):
    """Return the peak execution (sort and aggregation) memory of each query stage, in bytes."""
    tracker = spark.sparkContext.statusTracker()
    status_store = spark._jsc.sc().statusStore()
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(query.runId))
    stages = [
        status_store.lastStageAttempt(stage_id)
        for job in jobs
        for stage_id in job.stageIds
    ]
    return [stage.peakExecutionMemory() for stage in stages]


def test_running_stream_routes_every_batch_without_sorting(spark, tmp_path, arrivals):
    for batch_index, lines in enumerate(arrivals):
        data_dir = write_input(tmp_path, "invoice_lines", lines, batch_index)
    lines = stream_table(spark, data_dir, "invoice_lines", max_bytes_per_batch=1)
    query = route_lines(lines, f"{tmp_path}/out", interval="100 milliseconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
        spark.conf.unset(MAX_FILE_WRITERS_SETTING)
    assert measure_stage_memory(spark, query) == [0, 0, 0]


def test_routing_job_restores_session_config(spark, awkward_data):
    streams.stream_route_lines(spark, awkward_data)
    assert spark.conf.get(MAX_FILE_WRITERS_SETTING, None) is None
    with settings(spark, {MAX_FILE_WRITERS_SETTING: "9"}):
        streams.stream_route_lines(spark, awkward_data)
        assert spark.conf.get(MAX_FILE_WRITERS_SETTING) == "9"


@pytest.mark.usefixtures("as_if_large")
def test_small_upsert_reads_only_affected_files(spark, tmp_path, monkeypatch):
    initial_lines = [line(index, invoice=f"A{index:04}") for index in range(800)]
    new_lines = [line(800, invoice="A0450", stock_code="p2"), line(801, invoice="B")]
    output_dir = f"{tmp_path}/out"
    upsert_invoices(
        read_lines(spark, write_input(tmp_path, "invoice_lines", initial_lines)),
        "1",
        output_dir,
    )
    assert len(list(tmp_path.glob("out/invoice*/version=0/*.parquet"))) == 16

    scanned_paths = []
    original_read = store.VersionedTableStore._read

    def spy_on_read(self, table, paths):
        scanned_paths.extend(paths if table.by_key_range else [])
        return original_read(self, table, paths)

    with monkeypatch.context() as patch:
        patch.setattr(store.VersionedTableStore, "_read", spy_on_read)
        batch_df = read_lines(
            spark, write_input(tmp_path / "inbox", "invoice_lines", new_lines)
        )
        upsert_invoices(batch_df, "2", output_dir)
    assert [path.endswith(".parquet") for path in scanned_paths] == [True, True]
    cumulative_dir = write_input(tmp_path, "invoice_lines", new_lines, part=1)
    assert_selected_columns_match_sql(
        read_invoices(spark, output_dir), cumulative_dir, INVOICE_TOTALS
    )


def test_compacted_store_is_complete_without_superseded_folders(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "MERGE_FAN_IN", 3)
    table = store.TableSpec("latest", "slot bigint, id bigint", ["slot"])
    writer = store.VersionedTableStore(spark, f"{tmp_path}/all")
    for index in range(13):
        writer.upsert(
            table, spark.range(index, index + 1).selectExpr("id % 7 AS slot", "id")
        )
        writer.record(str(index))
    superseded_paths = writer.superseded(table)
    assert len(superseded_paths) == 13 - 3

    def ignore_superseded(parent, names):
        return [name for name in names if f"{parent}/{name}" in superseded_paths]

    shutil.copytree(tmp_path / "all", tmp_path / "rest", ignore=ignore_superseded)
    reader = store.VersionedTableStore(spark, f"{tmp_path}/rest")
    assert_same_rows(
        reader.current_rows(table), [(index % 7, index) for index in range(6, 13)]
    )
    assert [reader.has_load(load_id) for load_id in ("0", "12", "13")] == [
        True,
        True,
        False,
    ]
