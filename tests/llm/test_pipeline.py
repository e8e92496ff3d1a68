import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shiftledger.llm.tables import BENCHMARK, DOCUMENTS
from shiftledger.sources.workspace import stage_as_parquet
from tests.llm.corpus import with_conflicting_columns
from tests.llm.test_languages import generate_text
from tests.llm.test_sentence_pieces import REFERENCE_TOKENIZER
from tests.support import assert_same_rows, create_df, collect_tuples

BENCHMARK_ITEM = generate_text("l1", "item")


@pytest.fixture
def corpus_dir(spark, tmp_path):
    create_df(spark, [(1, BENCHMARK_ITEM)], BENCHMARK.schema).write.parquet(
        BENCHMARK.path(tmp_path)
    )
    return str(tmp_path)


def test_each_stage_removes_only_its_expected_rows(spark, corpus_dir):
    clean_rows = [
        (i, generate_text(lang, i, 100), lang)
        for i, lang in enumerate(["l0", "l1", "l2"] * 10)
    ]
    clean_rows += [
        (None, generate_text("l0", "no id"), "l0"),
        (30, generate_text("l2", "long", 100_000), None),
    ]
    bad_rows_by_stage = {
        "language_id": [(40, None, "l0"), (41, "", None), (42, "1 + 1", "l1")],
        "exact_dedup": [
            (-1, clean_rows[0][1].upper(), "l0"),
            clean_rows[1],
            (None, clean_rows[2][1], "l2"),
        ],
        "near_dedup": [
            (50, clean_rows[3][1] + " " + generate_text("l0", "more", 5), "l0")
        ],
        "decontamination": [
            (60, generate_text("l1", "host", 100) + " " + BENCHMARK_ITEM, "l1")
        ],
    }
    rows = clean_rows + [
        row for bad_rows in bad_rows_by_stage.values() for row in bad_rows
    ]
    docs_df = create_df(spark, rows, "doc_id long, text string, lang string")
    docs_df = with_conflicting_columns(
        docs_df.withColumn("source", F.lit(None).cast("string"))
    )
    for stage_name, run_stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = stage_as_parquet(run_stage(spark, docs_df, corpus_dir))
        for row in bad_rows_by_stage[stage_name]:
            rows.remove(row)
        assert filtered_df.dtypes == docs_df.dtypes
        assert_same_rows(filtered_df.select("doc_id", "text", "lang"), rows)
        docs_df = filtered_df
    encoded_df = corpus_pipeline.encode_pieces(spark, docs_df, corpus_dir).select(
        "doc_id", "piece_ids"
    )
    assert_same_rows(
        encoded_df,
        [(doc_id, REFERENCE_TOKENIZER.encode(text)) for doc_id, text, _ in clean_rows],
    )


def test_pipeline_handles_empty_corpus(spark, corpus_dir):
    create_df(spark, [], DOCUMENTS.schema).write.parquet(DOCUMENTS.path(corpus_dir))
    assert collect_tuples(corpus_pipeline.run(spark, corpus_dir)) == []
