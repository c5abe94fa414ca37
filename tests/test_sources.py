"""Test file I/O: round trips, row ordering and isolation from incomplete writes."""

import csv
import io
import random

import pytest

from parcelscope.operators.cleaning import clean_export
from parcelscope.operators.diagnostics import headline
from parcelscope.schema import EXPORT_HEADER
from parcelscope.session import get_partition_count
from parcelscope.sources import csv_files, results
from parcelscope.sources.file_order import read_lines
from parcelscope.sources.versions import UpsertTable, VersionedTable
from tests.support import (
    FAILED,
    SAMPLE_EXPORT_CSV,
    make_df_from_columns,
    list_data_files,
    make_deliveries_df,
    make_delivery,
    make_pair_rows,
    collect_sorted_rows,
    make_scan,
    make_scans_df,
)

HEADER = SAMPLE_EXPORT_CSV.splitlines()[0]


def test_export_preserves_special_characters_and_row_order(
    spark, as_on_a_cluster, tmp_path
):
    # Synthetic random strings of characters that need special handling in CSV.
    rng = random.Random(3)
    carriers = [
        "".join(rng.choices('a ,"\\\n\r\t\0#é', k=rng.randint(1, 5)))
        for _ in range(3_000)
    ]
    rows = [
        make_scan(5 * index, index, carrier=carrier)
        for index, carrier in enumerate(carriers)
    ]
    rng.shuffle(rows)
    csv_files.write_export(
        make_scans_df(spark, rows), str(tmp_path), order_by="source_seq"
    )

    loaded_df = csv_files.read_raw_export(spark, str(tmp_path))
    assert collect_sorted_rows(loaded_df.select("source_seq", "carrier")) == list(
        enumerate(carriers, 1)
    )
    stdlib_carriers = []
    for file in list_data_files(tmp_path):
        with file.open(newline="", encoding="utf-8") as lines:
            stdlib_carriers += [record["Carrier"] for record in csv.DictReader(lines)]
    assert len(list_data_files(tmp_path)) > 1 and stdlib_carriers == carriers


def test_clean_table_is_written_as_plain_csv(spark, tmp_path):
    row = make_delivery(
        **FAILED, delivery_id=80_000_000_001, region="", carrier=" Alder "
    )
    csv_files.write_export(make_deliveries_df(spark, [row]), str(tmp_path))
    assert list_data_files(tmp_path)[0].read_text().splitlines() == [
        HEADER,
        "80000000001,900,, Alder ,2023-03-06,2023-03-09,,Failed - Wrong Address,ADDR_ERR,,120",
    ]
    loaded_df = csv_files.read_deliveries(spark, str(tmp_path))
    assert loaded_df.first().asDict() == row | {"region": None}


def test_reads_export_with_bom_and_crlf(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        SAMPLE_EXPORT_CSV, encoding="utf-8-sig", newline="\r\n"
    )
    miles = csv_files.read_raw_export(spark, str(tmp_path)).select(
        "source_seq", "distance_miles"
    )
    assert collect_sorted_rows(miles)[:2] == [(1, "100"), (2, "15")]


def test_rejects_out_of_order_columns(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        ",".join(reversed(EXPORT_HEADER.values())) + "\n1" + "," * 10
    )
    with pytest.raises(Exception, match="header does not conform"):
        csv_files.read_deliveries(spark, str(tmp_path)).collect()


def test_row_order_is_preserved_across_file_splits(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    ids_by_file = {"a+b 100%.csv": range(300), "z.csv": range(300, 1_000)}
    lines = {
        name: [HEADER, *[f"{n}{',' * 10}" for n in ids]]
        for name, ids in ids_by_file.items()
    }
    for name, content in lines.items():
        (tmp_path / name).write_text("\n".join(content))

    export = csv_files.read_raw_export(spark, str(tmp_path))
    assert [row[:2] for row in collect_sorted_rows(export)] == [
        (n + 1, str(n)) for n in range(1_000)
    ]
    assert collect_sorted_rows(read_lines(spark, str(tmp_path))) == [
        (name, line_no, line)
        for name in lines
        for line_no, line in enumerate(lines[name], 1)
    ]
    assert get_partition_count(csv_files.read_deliveries(spark, str(tmp_path))) > len(
        ids_by_file
    )

    (tmp_path / "zz.csv").write_text(f'{HEADER}\n1000,,"two\nlines"{"," * 8}')
    last_row = collect_sorted_rows(csv_files.read_raw_export(spark, str(tmp_path)))[-1]
    assert last_row[:4] == (1_001, "1000", None, "two\nlines")


def record(key, region="North", ship_date="2024-01-05"):
    return f"{key},9,{region},Alder,{ship_date},,,Delivered,,Y,50"


@pytest.mark.parametrize("split_bytes", ["1500", "128m"])
def test_invalid_lines_are_isolated_at_any_split_size(
    spark, configure, tmp_path, split_bytes
):
    configure({"spark.sql.files.maxPartitionBytes": split_bytes})
    # These invalid lines are synthetic test data.
    invalid_lines = {
        10: record(10, '"stray'),
        20: record(20, 'stray"')[:-3],
        30: record("D-7"),
        40: "   ",
        99: "Total: 99 rows",
    }
    lines = [
        HEADER,
        *[invalid_lines.get(n) or record(n) for n in range(100)],
        "",
        HEADER,
    ]
    line_endings = ["\r\n"] * 50 + ["\n"] * 53
    (tmp_path / "a.csv").write_bytes(
        "".join(map(str.__add__, lines, line_endings)).encode()
    )

    records_df = csv_files.read_export_records(spark, str(tmp_path))
    verdicts = dict.fromkeys(invalid_lines, ("malformed", None)) | {
        30: ("bad_id", "50")
    }
    assert collect_sorted_rows(
        records_df.select("line_no", "line_text", "verdict", "distance_miles")
    ) == [(n + 2, lines[n + 1], *verdicts.get(n, ("ok", "50"))) for n in range(100)]


def test_multiline_csv_is_split_across_partitions(spark, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": "2000"})
    regions = [
        "a\nb",
        "\n",
        'x\r\n"y"\n\n,',
        f"\n{record(0)}\n",
        "plain",
        "line\n" * 900,
    ]
    regions += ["\n,"] * 150
    buffer = io.StringIO()
    rows = [[n, 9, region, *[""] * 7, region] for n, region in enumerate(regions)]
    csv.writer(buffer).writerows([HEADER.split(","), *rows])
    (tmp_path / "a.csv").write_bytes(buffer.getvalue().encode())

    export = csv_files.read_raw_export(spark, str(tmp_path), gapless=False)
    actual = collect_sorted_rows(
        export.select("source_seq", "region", "distance_miles")
    )
    assert [row[1:] for row in actual] == list(zip(regions, regions))
    assert get_partition_count(export) > 5


@pytest.mark.parametrize(
    "line, complaint",
    [
        ("Total: 1 row", "a.csv, line 3: malformed record"),
        (record(2, ship_date="2024-02-30"), "a.csv, line 3: unreadable ship_date"),
    ],
)
def test_typed_read_rejects_invalid_records(spark, tmp_path, line, complaint):
    (tmp_path / "a.csv").write_text(f"{HEADER}\n{record(1)}\n{line}\n")
    with pytest.raises(Exception, match=complaint):
        csv_files.read_deliveries(spark, str(tmp_path)).collect()


def test_cleaning_rejects_unparseable_ids(spark):
    raw_df = (
        make_scans_df(spark, [make_scan(1, 1)])
        .drop("delivery_id")
        .selectExpr("*", "'D-7' AS delivery_id")
    )
    with pytest.raises(Exception, match="unreadable delivery_id: D-7"):
        clean_export(raw_df).collect()


@pytest.mark.parametrize(
    "region, carrier", [("a=b", 'x\n"y"\\n\r'), ("", None), ('"', " ")]
)
def test_headline_round_trips_edge_case_labels(spark, tmp_path, region, carrier):
    metrics_df = headline(
        make_deliveries_df(spark, make_pair_rows(region, carrier, 15, 5))
    )
    results.save_headline(metrics_df, str(tmp_path))
    lines = list_data_files(tmp_path)[0].read_text().splitlines()
    assert [line.split("=")[0] for line in lines] == metrics_df.columns
    assert lines[0] == "first_attempt_pct=66.67"
    assert collect_sorted_rows(
        results.load_headline(spark, str(tmp_path))
    ) == collect_sorted_rows(metrics_df)


def test_headline_reader_skips_blank_lines(spark, tmp_path):
    (tmp_path / "headline.txt").write_text(
        "\notif_pct=74.6\n   \n\ntotal_records=1000\n"
    )
    assert collect_sorted_rows(results.load_headline(spark, str(tmp_path))) == [
        (None, 74.6, 1000, *[None] * 5)
    ]


def test_csv_distinguishes_empty_string_from_null(spark, tmp_path):
    df = make_df_from_columns(spark, id=[1, 2], label=["", None])
    csv_files.write_csv(df, str(tmp_path), keep_empty_text=True)
    loaded_df = csv_files.read_csv(
        spark, str(tmp_path), df.schema, keep_empty_text=True
    )
    assert collect_sorted_rows(loaded_df) == [(1, ""), (2, None)]


def test_uncommitted_versions_are_ignored(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    assert collect_sorted_rows(table.latest()) == []
    for version in (2, 10, 11):
        table.write(make_df_from_columns(spark, id=[version]), version)
    (tmp_path / "version=11" / "_SUCCESS").unlink()
    assert collect_sorted_rows(table.latest()) == [(10,)]
    assert collect_sorted_rows(table.latest(before=10)) == [(2,)]
    table.write(make_df_from_columns(spark, id=[12]), 11)
    assert collect_sorted_rows(table.appended()) == [(2,), (10,), (12,)]


def test_compaction_preserves_upserts(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), "id bigint, seen bigint", "id", "seen", merge_every=2
    )
    for version, (ids, seen) in enumerate(
        [([1, 2], [5, 5]), ([1, 2], [6, 4]), ([2, 3], [7, 1])]
    ):
        table.upsert(make_df_from_columns(spark, id=ids, seen=seen), version)
    assert collect_sorted_rows(table.read()) == [(1, 6), (2, 7), (3, 1)]
    assert collect_sorted_rows(
        table.read(before=2, keys=make_df_from_columns(spark, id=[2]))
    ) == [(2, 5)]
    assert not any("changes/version=0" in file for file in table.read().inputFiles())
