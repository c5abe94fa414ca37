"""Test that streaming matches batch results across batch boundaries, arrival order and restarts."""

import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from parcelscope.plans import streams
from parcelscope.plans.statements import sql_statement
from parcelscope.sources.tables import load_scans
from parcelscope.streaming import intake, monitors
from parcelscope.streaming.inbox import backfill, watch_scans, watch_uploads
from tests.support import (
    query_duckdb,
    assert_same_rows,
    collect_sorted_rows,
    make_scan,
    make_scans_df,
    stop_while_writing,
    write_tables,
)


@pytest.mark.parametrize(
    "plan, last_table",
    [
        (streams.stream_ingest_files, "tallies"),
        (streams.stream_clean_export, "deliveries"),
        (streams.stream_latest_status, "changes"),
        (streams.stream_late_scans, "days"),
        (streams.stream_daily_kpis, "kpis"),
        (streams.stream_hotspots, "ranking"),
        (streams.stream_failure_cost, "costs"),
        (streams.stream_failure_alerts, "alerts"),
    ],
)
def test_restart_after_mid_batch_failure_is_exactly_once(
    spark, awkward_dir, tmp_path, plan, last_table
):
    with stop_while_writing(last_table, 1), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        plan(spark, awkward_dir, str(tmp_path))
    resumed = plan(spark, awkward_dir, str(tmp_path))
    assert_same_rows(resumed, query_duckdb(awkward_dir, sql_statement(plan)))


@pytest.mark.parametrize(
    "job, plan",
    [
        (intake.LatestStatus, streams.stream_latest_status),
        (monitors.LiveHotspots, streams.stream_hotspots),
    ],
)
def test_handles_out_of_order_scans(spark, awkward_dir, tmp_path, job, plan):
    scans = load_scans(spark, awkward_dir)
    actual = backfill(job(spark, str(tmp_path)), scans, F.hash("source_seq"), batches=2)
    assert_same_rows(actual, query_duckdb(awkward_dir, sql_statement(plan)))


def test_late_scans_are_preserved_when_extracts_span_batches(
    spark, awkward_dir, tmp_path
):
    job = intake.LateScans(spark, str(tmp_path))
    scans = load_scans(spark, awkward_dir)
    expected = query_duckdb(awkward_dir, sql_statement(streams.stream_late_scans))
    for _ in range(2):
        assert_same_rows(backfill(job, scans, "source_seq"), expected)
    late_rows = collect_sorted_rows(job.late_scans.appended())
    assert len(late_rows) == sum(expected["late_scans"].to_pylist()) > 0
    assert set(late_rows) <= set(collect_sorted_rows(scans))


def test_rerun_ingests_new_rows_and_rejects_modified_rows(spark, tmp_path):
    def run_and_count(scans):
        data_dir = write_tables(tmp_path, {"raw_export": scans})
        return streams.stream_clean_export(spark, data_dir, f"{data_dir}/out").count()

    scans = [make_scan(n, n) for n in range(60)]
    assert [run_and_count(scans[:30]), run_and_count(scans), run_and_count(scans)] == [
        30,
        60,
        60,
    ]
    with pytest.raises(ValueError, match="have changed"):
        run_and_count([make_scan(0, 0, region="Elsewhere"), *scans[1:]])


def test_replayed_extract_adds_no_duplicates(spark, tmp_path):
    job = intake.CleanDeliveries(spark, str(tmp_path / "out"))
    initial_scans = [make_scan(2, 1, region="second"), make_scan(1, 1, region="first")]
    for scans in (initial_scans, [*initial_scans, make_scan(3, 2, region="new")]):
        make_scans_df(spark, scans).write.mode("append").parquet(f"{tmp_path}/pulls")
        job.start(watch_scans(spark, f"{tmp_path}/pulls")).awaitTermination()
    assert collect_sorted_rows(job.result().select("delivery_id", "region")) == [
        (1, "First"),
        (2, "New"),
    ]


def test_each_uploaded_file_is_ingested_once(spark, tmp_path):
    upload_dir = tmp_path / "uploads"
    upload_dir.mkdir()
    job = intake.UploadIngest(spark, str(tmp_path / "out"))
    # The invalid records in these files are synthetic test data.
    (upload_dir / "a.csv").write_text("Delivery_ID,Region\n1,North\nx,North\n\n")
    job.start(watch_uploads(spark, str(upload_dir))).awaitTermination()

    (upload_dir / "b.csv").write_text("REGION,DELIVERY_ID\nGulf,2\nGulf\n")
    (upload_dir / "c.csv").write_text("Delivery_ID\n3\n")
    os.utime(upload_dir / "c.csv", (1e9, 1e9))
    query = job.start(
        watch_uploads(spark, str(upload_dir), files_per_batch=1), every="0 seconds"
    )
    query.processAllAvailable()
    query.stop()

    assert collect_sorted_rows(job.result()) == [
        ("a.csv", 4, 2, 1, 0, 1),
        ("b.csv", 3, 1, 1, 1, 0),
        ("c.csv", 2, 1, 1, 0, 0),
    ]
    accepted = job.raw().select("delivery_id", "region")
    assert collect_sorted_rows(accepted) == [("1", "North"), ("2", "Gulf"), ("3", None)]
    assert collect_sorted_rows(job.quarantine().select("line_text")) == [
        ("Gulf",),
        ("x,North",),
    ]


def test_state_store_is_sized_for_input_without_changing_session_conf(
    spark, configure, small_dir, tmp_path
):
    configure({"spark.sql.shuffle.partitions": "5000"})
    original_conf = spark.conf.getAll
    job = intake.LatestStatus(spark, str(tmp_path))
    backfill(job, load_scans(spark, small_dir), "source_seq", batches=1)
    assert "RocksDB" in (tmp_path / "_checkpoint" / "offsets" / "0").read_text()
    state_store_dirs = list((tmp_path / "_checkpoint" / "state" / "0").glob("[0-9]*"))
    assert len(state_store_dirs) == spark.sparkContext.defaultParallelism
    assert spark.conf.getAll == original_conf
