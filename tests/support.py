"""Helpers for building test tables and comparing results. All names and values are synthetic."""

import io
import re
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from parcelscope.schema import DELIVERY_SCHEMA, SCAN_SCHEMA, TABLE_SCHEMAS
from parcelscope.sources.versions import VersionedTable

_ids = count(1)

VALID_DELIVERY = {
    "order_id": 900,
    "region": "North",
    "carrier": "Alder Freight",
    "ship_date": date(2023, 3, 6),
    "promised_delivery_date": date(2023, 3, 9),
    "actual_delivery_date": date(2023, 3, 8),
    "delivery_status": "Delivered",
    "failure_reason_code": None,
    "order_complete": "Y",
    "distance_miles": 120,
}
FAILED = {
    "delivery_status": "Failed - Wrong Address",
    "failure_reason_code": "ADDR_ERR",
    "actual_delivery_date": None,
    "order_complete": None,
}

# Nine scans of eight deliveries, with hand-crafted data quality issues.
SAMPLE_EXPORT_CSV = """\
Delivery_ID,Order_ID,Region,Carrier,Ship_Date,Promised_Delivery_Date,Actual_Delivery_Date,\
Delivery_Status,Failure_Reason_Code,Order_Complete,Distance_Miles
1,11,MID-COAST,  Cedar Express  ,10/03/2025,2025-10-06,06-Oct-2025,delivered,,Y,100
2,12,Mid-Coast,CEDAR   EXPRESS,04-Oct-2025,10/05/2025,,FAILED - WRONG ADDRESS,ADDR_ERR,,15
3,13,,Birch Logistics,2025-10-06,2025-10-10,10/13/2025,Delivered - Late,,Y,620
4,14,north,birch logistics,2025-10-06,8-Oct-2025,2025-10-07,  Delivered  ,,N,40
5,15,North,Birch Logistics,12/29/2025,02-Jan-2026,,failed - carrier delay,CARRIER_DELAY,,300
6,16,,Alder Freight,02/30/2025,2025-10-08,,Failed - Customer Unavailable,CUST_UNAVAIL,,55
7,17,Gulf,Alder Freight,2025-10-10,2025-10-06,,Delivered,,Y,70
8,18,Gulf,Dune Parcel,2025-10-07,2025-10-07,,Failed - Carrier Delay,CARRIER_DELAY,,90
3,13,North,BIRCH LOGISTICS,10/06/2025,10-Oct-2025,2025-10-13,Delivered - Late,,Y,620
"""


def make_delivery(**overrides):
    """Build an on-time, in-full delivery record with optional field overrides."""
    return {"delivery_id": next(_ids), **VALID_DELIVERY, **overrides}


def make_pair_rows(region, carrier, num_rows, num_failures):
    """Build `num_rows` deliveries for a region and carrier, the first `num_failures` failed."""
    return [
        make_delivery(
            region=region, carrier=carrier, **(FAILED if i < num_failures else {})
        )
        for i in range(num_rows)
    ]


def make_scan(source_seq, delivery_id, **overrides):
    """Build a valid export scan record with optional field overrides."""
    string_fields = {
        name: value and str(value) for name, value in VALID_DELIVERY.items()
    }
    return {
        **string_fields,
        "source_seq": source_seq,
        "delivery_id": delivery_id,
        "order_id": 900,
        "scanned_at": datetime(2023, 3, 8, 12),
        "export_date": date(2023, 3, 9),
        **overrides,
    }


def make_arrow_table(rows, schema):
    """Build an Arrow table from dictionaries, or from tuples in schema column order."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def table(spark, name, rows):
    """Create a DataFrame from `rows` using the schema of input table `name`."""
    return make_df(spark, rows, TABLE_SCHEMAS[name])


def make_df(spark, rows, schema):
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_deliveries_df(spark, rows):
    return make_df(spark, rows, DELIVERY_SCHEMA)


def make_scans_df(spark, rows):
    return make_df(spark, rows, SCAN_SCHEMA)


def make_df_from_columns(spark, **columns):
    """Create a DataFrame from one list of values per column."""
    return spark.createDataFrame(pa.table(columns))


def evaluate(spark, column_fn, *column_values):
    """Apply a column function to parallel lists of values."""
    input_df = make_df_from_columns(
        spark, **{f"c{i}": values for i, values in enumerate(column_values)}
    )
    return [row[0] for row in input_df.select(column_fn(*input_df.columns)).collect()]


def write_tables(data_dir: Path, tables) -> str:
    """Write all input tables as Parquet. Tables missing from `tables` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def query_duckdb(data_dir, statement) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def collect_sorted_rows(result):
    """Collect a DataFrame or Arrow table as tuples in a deterministic order."""
    result = result if isinstance(result, pa.Table) else result.toArrow()
    rows = zip(*[column.to_pylist() for column in result.columns])

    def sort_key(row):
        return [(v is None, round(v, 6) if isinstance(v, float) else v) for v in row]

    return sorted(rows, key=sort_key)


def assert_same_rows(actual, expected):
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == tuple(
            pytest.approx(v, rel=1e-9, abs=1e-12) if isinstance(v, float) else v
            for v in expected_row
        )


def collect_records(df):
    return df.toArrow().to_pylist()


def group_by_key(items, key):
    groups = {}
    for item in items:
        groups.setdefault(key(item), []).append(item)
    return groups


def has_failed(record):
    return (record["delivery_status"] or "").lower().startswith("failed")


def naive_label(text):
    text = re.sub(" +", " ", re.sub(r"[\x00-\x1f]", "", text or "").strip(" "))
    title_cased_chars = [
        char.lower() if text[:i][-1:].isalpha() else char.upper()
        for i, char in enumerate(text)
    ]
    return "".join(title_cased_chars) or "Unknown"


def get_physical_plan(df) -> str:
    buffer = io.StringIO()
    with redirect_stdout(buffer):
        df.explain()
    return buffer.getvalue()


class Stopped(Exception):
    """Raised to simulate the job being killed."""


@contextmanager
def stop_while_writing(table_name, version):
    """Simulate a crash that leaves a table version with data files but no _SUCCESS marker."""
    original_write = VersionedTable.write

    def write_with_crash(self, df, version_number):
        result = original_write(self, df, version_number)
        if (Path(self.path).name, version_number) == (table_name, version):
            Path(self.path, f"version={version_number}", "_SUCCESS").unlink()
            raise Stopped
        return result

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(VersionedTable, "write", write_with_crash)
        yield


def list_data_files(directory: Path):
    """Recursively list the data files under `directory`, sorted by path."""
    return sorted(path for path in directory.rglob("part-*") if path.suffix != ".crc")
