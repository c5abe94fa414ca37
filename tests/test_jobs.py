"""Test batch job outputs, reruns and recovery after an interruption."""

from datetime import date

import pytest

from parcelscope.cli import main
from parcelscope.jobs import intake, reporting
from parcelscope.jobs.loading import (
    MergedDeliveries,
    MonthlyKpis,
    IncrementalLoader,
    merge_export,
)
from parcelscope.operators.trends import monthly_kpis
from parcelscope.plans import all_plans
from parcelscope.sources import results
from parcelscope.sources.csv_files import read_raw_export
from parcelscope.sources.versions import VersionedTable
from tests.support import (
    SAMPLE_EXPORT_CSV,
    Stopped,
    assert_same_rows,
    list_data_files,
    make_deliveries_df,
    make_delivery,
    make_pair_rows,
    collect_records,
    collect_sorted_rows,
    make_scan,
    make_scans_df,
    stop_while_writing,
    write_tables,
)


@pytest.fixture
def export_file(tmp_path):
    file = tmp_path / "export.csv"
    file.write_text(SAMPLE_EXPORT_CSV)
    return file


def test_ingest_reads_all_files_in_directory(spark, tmp_path):
    input_dir, out = tmp_path / "in", tmp_path / "out"
    input_dir.mkdir()
    # Synthetic input with deliberately invalid lines.
    (input_dir / "a.csv").write_text(
        'CARRIER,Delivery_ID\n" A, ""B""",7\n\nC,x\n"D,8\n', "utf-8-sig"
    )
    (input_dir / "b.csv").write_text(
        "Delivery_ID,Note\r\n9,hello\r\nDelivery_ID,Note\r\n"
    )
    assert intake.ingest_uploads(spark, str(input_dir), str(out)).count() == 4

    raw, quarantine = (
        spark.read.parquet(f"{out}/lines/table={t}") for t in ("raw", "quarantine")
    )
    accepted = raw.select("file_name", "line_no", "delivery_id", "carrier")
    assert collect_sorted_rows(accepted) == [
        ("a.csv", 2, "7", ' A, "B"'),
        ("b.csv", 2, "9", None),
    ]
    assert [row[:4] for row in collect_sorted_rows(quarantine)] == [
        ("a.csv", 4, "C,x", "bad_id"),
        ("a.csv", 5, '"D,8', "malformed"),
    ]


def test_uploads_to_deliveries_reconciles_line_counts(spark, tmp_path):
    input_dir, out = tmp_path / "in", tmp_path / "out"
    input_dir.mkdir()
    # Synthetic input with deliberately invalid lines.
    (input_dir / "a.csv").write_bytes(
        b'Region,Delivery_ID,Order_ID\r\n"x,1,1\nnorth, 007,-3\r\nEnd\n'
    )
    (input_dir / "b.csv").write_bytes(
        b"Delivery_ID,Order_ID\n7,1\n8, 2\r\n\nD-9,3\n8, 2\n"
    )
    actual = intake.uploads_to_deliveries(spark, str(input_dir), str(out))
    assert [(*row[:3], *row[-3:]) for row in collect_sorted_rows(actual)] == [
        (7, None, "North", "a.csv", 3, 2),
        (8, 2, "Unknown", "b.csv", 3, 2),
    ]
    ledger = spark.read.parquet(f"{out}/ledger")
    counts = ledger.select(
        "file_name", "skipped", "malformed", "bad_id", "repeated", "kept"
    )
    assert collect_sorted_rows(counts) == [
        ("a.csv", 1, 2, 0, 0, 1),
        ("b.csv", 2, 0, 1, 2, 1),
    ]


def test_validation_quarantines_invalid_scan_once_with_raw_values(spark, tmp_path):
    invalid_scan = make_scan(2, 2, region=" ", distance_miles="88 mi")
    violations = intake.validate_export(
        make_scans_df(spark, [make_scan(1, 1), invalid_scan]), str(tmp_path)
    )
    assert collect_sorted_rows(violations) == [
        (2, "bad_distance", 2),
        (2, "missing_label", 2),
    ]
    accepted, quarantine = (
        collect_records(spark.read.parquet(f"{tmp_path}/scans/table={name}"))
        for name in ("accepted", "quarantine")
    )
    assert accepted == [make_scan(1, 1) | {"broken_rules": []}]
    assert quarantine == [
        invalid_scan | {"broken_rules": ["missing_label", "bad_distance"]}
    ]


def test_validation_rerun_removes_stale_partitions(spark, configure, tmp_path):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    intake.validate_export(
        make_scans_df(spark, [make_scan(1, 1, region=None)]), str(tmp_path)
    )
    assert (
        collect_sorted_rows(
            intake.validate_export(
                make_scans_df(spark, [make_scan(1, 1)]), str(tmp_path)
            )
        )
        == []
    )


def test_cleaning_overwrites_output_and_feeds_diagnostics(spark, export_file, tmp_path):
    intake.clean_to_csv(make_scans_df(spark, [make_scan(1, 99)]), str(tmp_path))
    assert (
        intake.clean_to_csv(
            read_raw_export(spark, str(export_file)), str(tmp_path)
        ).count()
        == 8
    )
    summary = collect_sorted_rows(spark.read.csv(f"{tmp_path}/summary", header=True))
    assert summary[:3] == [
        ("clean_rows", None, "8"),
        ("raw_rows", None, "9"),
        ("status_rows", "Delivered", "3"),
    ]

    metrics = reporting.run_diagnostics(spark, f"{tmp_path}/clean", str(tmp_path))
    assert metrics.first()[:3] == (50.0, 12.5, 8)
    assert spark.table("deliveries").count() == 8
    saved = results.load_results(spark, str(tmp_path))
    assert collect_sorted_rows(saved["failure_hotspots"]) == []
    assert collect_sorted_rows(saved["root_cause_breakdown"])[0] == (
        1,
        "CARRIER_DELAY",
        2,
        50.0,
    )
    assert collect_sorted_rows(saved["lead_time_stats"])[1] == (
        "Birch Logistics",
        4.0,
        4.24,
        2,
    )


def test_report_tables_match_plan_outputs(spark, small_dir, tmp_path):
    plans = all_plans()
    (tmp_path / "notes.txt").write_text("keep me")
    spark.range(3).write.parquet(f"{tmp_path}/kpi_cards")
    manifest = collect_sorted_rows(
        plans["publish_report"](spark, small_dir, str(tmp_path))
    )
    assert len(manifest) == 7 and (tmp_path / "notes.txt").read_text() == "keep me"
    for name, _ in manifest:
        assert_same_rows(
            spark.read.parquet(f"{tmp_path}/{name}"), plans[name](spark, small_dir)
        )


def test_findings_resume_after_interruption_and_detect_changed_export(
    spark, export_file, tmp_path
):
    out = tmp_path / "out"

    def run():
        return dict(
            collect_sorted_rows(
                reporting.export_to_findings(spark, str(export_file), str(out), "csv")
            )
        )

    def fail_after_partial_write(metrics, path):
        (out / "results" / "headline").mkdir(parents=True)
        (out / "results" / "headline" / "part-0.txt").write_text("total_records=999")
        raise Stopped

    with pytest.MonkeyPatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(results, "save_headline", fail_after_partial_write)
        run()
    clean_files = list_data_files(out / "clean")
    assert (
        run()["total_records"] == "8" and list_data_files(out / "clean") == clean_files
    )

    output_files = list_data_files(out)
    assert run()["otif_rate"] == "12.5%" and list_data_files(out) == output_files

    export_file.write_text(SAMPLE_EXPORT_CSV + "9,19,,,,,,,,,\n")
    assert run()["total_records"] == "9"


def test_export_to_report_end_to_end_with_invalid_lines(spark, export_file, tmp_path):
    header, body = SAMPLE_EXPORT_CSV.split("\n", 1)
    # Synthetic input with deliberately invalid lines.
    export_file.write_text(
        f'{header}\n9,19,"North{"," * 8}\n{body}D-7{"," * 10}\nTotal: 11\n'
    )
    out = tmp_path / "out"

    def run(**settings):
        metrics = reporting.export_to_report(
            spark, str(export_file), str(out), "csv", **settings
        )
        return {
            tuple(filter(None, row[:-1])): row[-1]
            for row in collect_sorted_rows(metrics)
        }

    unfiltered = run()
    assert [unfiltered[name, "row_count"] for name in reporting.REPORT_TABLES] == [
        9,
        9,
        1,
        1,
        0,
        3,
        3,
    ]
    assert (
        unfiltered["headline", "total_records"] == 8
        and unfiltered["kpi_cards", "otif_rate"] == 0.125
    )
    assert unfiltered["headline", "worst_combo_failure_rate"] is None
    assert unfiltered["headline", "top_failure_cause_pct", "CARRIER_DELAY"] == 50
    assert (
        unfiltered["lead_time_stats", "stdev_lead_time_days", "Birch Logistics"] == 4.24
    )
    counts = spark.read.csv(f"{out}/record_counts", header=True)
    assert collect_sorted_rows(counts) == [
        ("bad_id", "1"),
        ("malformed", "2"),
        ("ok", "9"),
    ]

    clean_files = list_data_files(out / "clean")
    filtered = run(regions=["Gulf", "North"], min_rows=2, k=1)
    assert (
        filtered["headline", "total_records"] == 4
        and list_data_files(out / "clean") == clean_files
    )
    assert (
        filtered["failure_hotspots", "failure_rate_pct", "North", "Birch Logistics"]
        == 50
    )
    assert ("total_records", "4") in collect_sorted_rows(
        spark.read.parquet(f"{out}/findings")
    )


def test_sliced_diagnostics_applies_custom_filters_and_thresholds(spark, tmp_path):
    rows = make_pair_rows("North", "A", 4, 1) + make_pair_rows("North", "B", 3, 3)
    rows += make_pair_rows("Gulf", "A", 9, 9)
    data_dir = write_tables(tmp_path, {"deliveries": rows})
    actual = all_plans()["sliced_diagnostics"](
        spark, data_dir, data_dir, ["North"], min_rows=4
    )
    assert collect_sorted_rows(actual) == [
        (0, 42.86, 42.86, 7, "North", "A", 25.0, "ADDR_ERR", 100.0, 1, 1)
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{data_dir}/views/lead_time_stats")
    ) == [(0, "A", 2.0, 0.0, 3)]


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_findings_fail_before_writing_if_a_column_is_missing(
    spark, tmp_path, file_format
):
    export = make_scans_df(spark, [make_scan(1, 1)]).drop("carrier")
    export.write.save(f"{tmp_path}/export", file_format, header=True)
    with pytest.raises(ValueError, match="missing columns: carrier"):
        reporting.export_to_findings(
            spark, f"{tmp_path}/export", f"{tmp_path}/out", file_format
        )
    assert not (tmp_path / "out").exists()


def test_incremental_load_is_exactly_once_after_interruption(spark, tmp_path):
    day1, day2 = date(2024, 1, 1), date(2024, 1, 2)
    scan_specs = [(7, 1, day1), (8, 2, day1), (9, 2, day1), (3, 2, day2), (4, 3, day2)]
    raw = make_scans_df(
        spark,
        [
            make_scan(seq, key, export_date=day, order_id=seq)
            for seq, key, day in scan_specs
        ],
    )
    loader = IncrementalLoader(spark, str(tmp_path))
    loader.start_from(make_deliveries_df(spark, [make_delivery(delivery_id=1)]))
    with stop_while_writing("ledger", 2), pytest.raises(Stopped):
        loader.load(raw, steps=2)
    assert loader.table().count() == 2 and loader.pending_pulls(raw) == [str(day2)]

    for _ in range(2):
        loader.load(raw)
        assert [row[:2] for row in collect_sorted_rows(loader.table())] == [
            (1, 900),
            (2, 8),
            (3, 4),
        ]
        assert collect_sorted_rows(loader.ledger()) == [
            (day1, 3, 1, 1, 1, 2),
            (day2, 2, 1, 0, 1, 3),
        ]

    VersionedTable(spark, f"{tmp_path}/deliveries", "delivery_id bigint").write(
        spark.range(0), 2
    )
    with pytest.raises(intake.RowCountError):
        loader.load(raw)


def test_interrupted_merge_leaves_table_unchanged(spark, tmp_path):
    target = MergedDeliveries(spark, str(tmp_path))
    target.start_from(
        make_deliveries_df(spark, [make_delivery(delivery_id=key) for key in (1, 2, 3)])
    )
    before = collect_sorted_rows(target.table())
    raw = make_scans_df(
        spark,
        [
            make_scan(1, 2),
            make_scan(2, 3),
            make_scan(3, 3, distance_miles=None),
            make_scan(4, 4),
        ],
    )
    with stop_while_writing(tmp_path.name, 1), pytest.raises(Stopped):
        target.merge(raw)
    assert collect_sorted_rows(target.table()) == before

    target.merge(raw)
    merged = collect_sorted_rows(target.table())
    assert [row[-1] for row in merged] == ["kept", "unchanged", "updated", "inserted"]
    target.merge(raw)
    assert [row[:-1] for row in collect_sorted_rows(target.table())] == [
        row[:-1] for row in merged
    ]


def test_refresh_overwrites_only_affected_month_partitions(spark, tmp_path):
    ship_dates = {
        1: date(2023, 1, 9),
        2: date(2023, 2, 9),
        3: None,
        4: date(2023, 3, 9),
    }
    rows = [
        make_delivery(delivery_id=key, ship_date=day) for key, day in ship_dates.items()
    ]
    existing_df = make_deliveries_df(spark, rows)
    march_updates = make_scans_df(spark, [make_scan(1, 1), make_scan(2, 3)])
    kpis = MonthlyKpis(spark, str(tmp_path))
    kpis.rebuild(existing_df)
    february_files = list_data_files(tmp_path / "ship_month=2023-02-01")
    for _ in range(2):
        assert set(kpis.refresh(existing_df, march_updates)) == {
            "2023-01-01",
            "2023-03-01",
            None,
        }
        assert collect_sorted_rows(kpis.table()) == collect_sorted_rows(
            monthly_kpis(merge_export(existing_df, march_updates))
        )
    assert (
        february_files
        and list_data_files(tmp_path / "ship_month=2023-02-01") == february_files
    )


def test_refresh_applies_successive_exports_incrementally(spark, tmp_path):
    existing_rows = [make_delivery(delivery_id=1, ship_date=date(2023, 1, 9))]
    exports = [
        [make_scan(1, 2), make_scan(2, 3)],
        [make_scan(1, 3, ship_date="2023-04-03")],
    ]
    january_files = []
    for export in exports:
        data_dir = write_tables(
            tmp_path, {"deliveries": existing_rows, "raw_export": export}
        )
        kpis = all_plans()["refresh_monthly_kpis"](spark, data_dir, data_dir)
        january_files.append(
            list_data_files(tmp_path / "monthly_kpis" / "ship_month=2023-01-01")
        )
    counts = collect_sorted_rows(kpis.select("ship_month", "total_deliveries"))
    assert counts == [(date(2023, month, 1), 1) for month in (1, 3, 4)]
    assert january_files[0] and january_files[0] == january_files[1]


def test_cli_commands(
    spark, monkeypatch, capsys, small_dir, export_file, tmp_path_factory
):
    monkeypatch.setattr("parcelscope.cli.get_session", lambda master: spark)
    out = tmp_path_factory.mktemp("out")
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(all_plans())
    main(["run", "otif_rate", small_dir, "--out", str(out)])
    assert "otif_pct" in capsys.readouterr().out and list_data_files(out / "otif_rate")
    main(["findings", str(export_file), str(out)])
    assert "CARRIER_DELAY (50.0% of all failures)" in capsys.readouterr().out
    main(["run", "failure_hotspots", small_dir, "--min-rows", "5000"])
    assert "|   1|" not in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["run", "otif_rate", small_dir, "--parcels-per-year", "5"])
    main(["--rows", "99", "report", str(export_file), str(out), "--min-rows", "2"])
    assert "Cedar Express" in capsys.readouterr().out and list_data_files(
        out / "cleaning_audit"
    )
    main(["ingest", str(export_file.parent), str(out)])
    assert "ok|    9" in capsys.readouterr().out
    main(["run", "failure_forecast", small_dir, "--cutoff", "2023-06-05"])
    assert "2023-06-05" in capsys.readouterr().out

    (out / "size.sql").write_text(
        "-- How many are there?\nSELECT count(*) AS n FROM deliveries;\n"
    )
    main(["sql", small_dir, str(out / "size.sql")])
    assert "2000" in capsys.readouterr().out
    make_scans_df(spark, [make_scan(1, 1)]).write.parquet(f"{out}/pulls")
    main(["watch", "daily-kpis", f"{out}/pulls", f"{out}/kpis"])
    assert "2023-03-06| North" in capsys.readouterr().out
