"""Tests that each corpus pipeline stage drops the expected documents and retains clean ones."""

import corpus_pipeline
from parcelscope.llm.staging import stage_to_storage
from tests.llm.support import EDGE_CASE_ROWS, documents, prose
from tests.support import make_df_from_columns, collect_sorted_rows

QUESTION = prose("question", 25)
ESSAY = prose("essay", 4_000)
CLEAN_ROWS = [(n, prose(n, 80), "xx") for n in range(100, 110)]
DIRTY_ROWS = [
    (20, "123 456"),
    (21, CLEAN_ROWS[0][1].replace(" ", "")),
    (22, ESSAY),
    (23, f"{ESSAY} indeed"),
    (24, f"{prose('before', 50)} {QUESTION}"),
]


def write_inputs(spark, data_dir, rows):
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    make_df_from_columns(spark, item_id=[1], text=[QUESTION]).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_drops_expected_documents(spark, tmp_path):
    data_dir = write_inputs(spark, tmp_path, CLEAN_ROWS + DIRTY_ROWS + EDGE_CASE_ROWS)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    expected_ids = [row[0] for row in collect_sorted_rows(docs.select("doc_id"))]
    dropped_ids_by_stage = [[1, 2, 3, None, 20], [4, 21], [23], [24]]
    for (name, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        output_df = stage_to_storage(stage(spark, docs, data_dir))
        for doc_id in dropped_ids:
            expected_ids.remove(doc_id)
        assert [
            row[0] for row in collect_sorted_rows(output_df.select("doc_id"))
        ] == expected_ids, name
        assert output_df.dtypes == docs.dtypes
        docs = output_df
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    assert [
        row[0]
        for row in collect_sorted_rows(packed_df.filter("piece = 0").select("doc_id"))
    ] == expected_ids


def test_handles_empty_input(spark, tmp_path):
    packed_df = corpus_pipeline.run(spark, write_inputs(spark, tmp_path, []))
    assert packed_df.count() == 0
    assert (
        packed_df.columns
        == "doc_id piece start length ids_crc32 sequence_id offset".split()
    )
