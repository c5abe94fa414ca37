"""Small test corpora and assertion helpers. All text is synthetic."""

import random
import re

import duckdb
import pyarrow as pa
from pyspark.sql import functions as F

from parcelscope.llm import plans
from tests.support import assert_same_rows, get_physical_plan

MAX_LONG = 2**63 - 1

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "doc_key text_key row record found place digest size kept shard slot draw bucket length offset "
    "start words template fingerprint component score lines spans part piece_id _salt a.b"
).split()


def with_conflicting_columns(df):
    extra_columns = {
        name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns
    }
    return df.withColumns(
        extra_columns | {"labels": F.create_map(F.lit("a"), F.lit(1))}
    )


def documents(spark, rows):
    """Build a DataFrame from (doc_id, text[, lang]) rows, with extra conflicting columns."""
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
        "lang": pa.array([row[2] if row[2:] else None for row in rows], pa.string()),
    }
    return with_conflicting_columns(spark.createDataFrame(pa.table(columns)))


def prose(seed, num_words, vocabulary=5_000):
    """Generate a deterministic text of `num_words` words sampled from `vocabulary` pseudo-words."""
    rng = random.Random(seed)
    return " ".join(
        "".join("bakelimonu"[int(digit)] for digit in f"{rng.randrange(vocabulary):04}")
        for _ in range(num_words)
    )


PASSAGE = prose("shared", 60)
VERY_LONG_TEXT = "\n".join(prose(line, 40) for line in range(6_000))

# Covers null and duplicate IDs; null, empty, blank and very long texts; and duplicate rows.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, PASSAGE),
    (4, PASSAGE),
    (4, prose("same id", 30)),
    (None, f"{PASSAGE}\n{prose('no id', 20)}"),
    (None, None),
    (-5, "Ünï códé 字 \U0001f600 \x00 end"),
    (2**40, f"{VERY_LONG_TEXT}\n{PASSAGE}"),
]


def rank_of(doc_id):
    return MAX_LONG if doc_id is None else doc_id


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def ascii_lower(text):
    return text.encode().lower().decode()


def assert_plan_matches_sql(spark, plan, data_dir):
    actual = plan(spark, data_dir).toArrow()
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        expected = connection.sql(plans.sql_statement(plan)).to_arrow_table()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def assert_native_plan(df):
    assert not re.search(
        "Python|Pandas|InArrow|Cartesian|NestedLoop", get_physical_plan(df)
    )
