"""Test the corpus pipeline stages, in sequence and individually."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.helpers import collect_sorted, read_capture_rows
from tests.llm.samples import EDGE_CASE_ROWS, documents, with_conflicting_columns
from wordtide.storage import materialize


def test_each_stage_processes_previous_stage_output(spark, medium_capture):
    docs_df = spark.read.parquet(f"{medium_capture}/documents.parquet")
    input_dtypes = docs_df.dtypes
    id_counts_by_stage = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, medium_capture), name)
        assert docs_df.dtypes == input_dtypes
        id_counts_by_stage.append(
            Counter(doc_id for (doc_id,) in collect_sorted(docs_df, "doc_id"))
        )
    after_quality, after_toxicity, after_dedup, after_mixing = id_counts_by_stage
    assert (
        set(after_quality) > set(after_toxicity) > set(after_dedup) > set(after_mixing)
    )

    labels = read_capture_rows(medium_capture, "labels")
    low_quality_ids = {row.doc_id for row in labels if not row.quality}
    toxic_ids = {row.doc_id for row in labels if row.toxic}
    clean_ids = {row.doc_id for row in labels} - low_quality_ids - toxic_ids
    assert len(low_quality_ids & set(after_quality)) <= 0.05 * len(low_quality_ids)
    assert len(toxic_ids & set(after_toxicity)) <= 0.2 * len(toxic_ids)
    assert len(clean_ids & set(after_toxicity)) >= 0.97 * len(clean_ids)

    text_by_id = {
        row.doc_id: row.text for row in read_capture_rows(medium_capture, "documents")
    }
    assert len({text_by_id[doc_id] for doc_id in after_dedup}) == after_dedup.total()
    assert set(after_mixing.values()) == {1, 2}
    packed_df = corpus_pipeline.run(spark, medium_capture)
    assert (
        Counter(
            doc_id
            for (doc_id,) in collect_sorted(packed_df.filter("piece = 0"), "doc_id")
        )
        == after_mixing
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
@pytest.mark.parametrize(
    ("name", "stage"), corpus_pipeline.STAGES, ids=dict(corpus_pipeline.STAGES)
)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, small_capture, name, stage, rows
):
    docs_df = with_conflicting_columns(documents(spark, rows))
    result_df = stage(spark, docs_df, small_capture)
    assert set(collect_sorted(result_df, "doc_id")) <= set(
        collect_sorted(docs_df, "doc_id")
    )
    assert result_df.dtypes == docs_df.dtypes or name == corpus_pipeline.STAGES[-1][0]
