"""Tests for the corpus reports and pipeline against the sample tables."""

from __future__ import annotations

import random
import re
from collections import Counter

import duckdb
import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from playstar.llm import queries
from playstar.operators.frames import create_literal_df
from playstar.storage.scratch import materialize
from tests.llm.support import collect_by_id, random_text, with_dummy_columns
from tests.support import assert_rows_equal, get_executed_plan

TABLES = ("documents", "labels", "benchmark", "pages", "embeddings", "conversations")
DOCUMENTS_DDL = "doc_id long, text string, lang string, source string, n_chars long"
REFERENCE_SQL_BY_QUERY = {
    queries.url_verdicts: queries.LISTED_URL_RULES_SQL,
    queries.source_mix: queries.SOURCE_TARGETS_SQL,
    queries.suffix_array_dedup: queries.REPEATED_BYTES_SQL,
    queries.ngram_jaccard_join: queries.NEAR_DUPLICATE_GROUPS_SQL,
    queries.exact_top_k: queries.HIGHEST_INNER_PRODUCTS_SQL,
    queries.benchmark_decontamination: queries.BENCHMARK_OVERLAP_SQL,
}
JVM_ONLY_QUERIES = (
    queries.url_verdicts,
    queries.source_mix,
    queries.benchmark_decontamination,
    queries.chat_transcripts,
)


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def duck(data_dir):
    connection = duckdb.connect()
    for name in TABLES:
        connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


@pytest.fixture
def run(spark, data_dir, monkeypatch):
    """Return a query runner that checks the physical plans of the result and all intermediate writes."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(get_executed_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)

    def run_and_check_plans(query):
        result_df = query(spark, data_dir)
        forbidden_pattern = "Cartesian|NestedLoop" + "|Python|Pandas|InArrow" * (
            query in JVM_ONLY_QUERIES
        )
        assert not [
            plan
            for plan in [*plans, get_executed_plan(result_df)]
            if re.search(forbidden_pattern, plan)
        ]
        return result_df

    return run_and_check_plans


@pytest.mark.parametrize("query", REFERENCE_SQL_BY_QUERY)
def test_report_matches_reference_sql(run, duck, query):
    expected = duck.sql(REFERENCE_SQL_BY_QUERY[query])
    assert_rows_equal(run(query).select(expected.columns), expected.fetchall())


def test_source_totals_are_within_one_sampling_stddev_of_target(run):
    mix_pdf = run(queries.source_mix).toPandas()
    assert (mix_pdf.taken <= 2 * mix_pdf["size"]).all()
    for _, source_pdf in mix_pdf.groupby("source"):
        fraction = source_pdf.rate.iloc[0] % 1
        stddev = ((source_pdf["size"] ** 2).sum() * fraction * (1 - fraction)) ** 0.5
        assert abs(source_pdf.taken.sum() - source_pdf.target.iloc[0]) <= stddev


@pytest.mark.parametrize(
    ("query", "predicted", "truth", "least_accuracy"),
    [
        (queries.language_predictions, "lang_pred", "lang FROM documents", 0.99),
        (queries.toxicity_scores, "predicted", "toxic FROM labels", 0.93),
        (queries.quality_scores, "predicted", "quality FROM labels", 0.97),
    ],
)
def test_accuracy_on_held_out_documents(
    run, duck, query, predicted, truth, least_accuracy
):
    predictions = collect_by_id(run(query))
    assert len(predictions) == len(duck.sql("FROM documents").fetchall()) and all(
        0 <= row.score <= 1 for row in predictions.values()
    )
    labels = duck.sql(f"SELECT doc_id, {truth}").fetchall()
    is_correct = [
        predictions[doc_id][predicted] == label
        for doc_id, label in labels
        if predictions[doc_id].held_out
    ]
    assert sum(is_correct) >= least_accuracy * len(is_correct) > 50


def test_conversations_without_quotes_preserve_turn_order(run, duck):
    reference_sql = """SELECT conv_id, string_agg(format(E'<|im_start|>{}\n{}<|im_end|>\n', role, text), '' ORDER BY turn)
                  FROM conversations GROUP BY conv_id"""
    assert_rows_equal(
        run(queries.chat_transcripts).select("conv_id", "text"),
        duck.sql(reference_sql).fetchall(),
    )


def write_tables(output_dir, docs, benchmark_text):
    docs.write.parquet(str(output_dir / "documents.parquet"))
    benchmark_df = create_literal_df(
        docs.sparkSession, [(1, benchmark_text)], "item_id long, text string"
    )
    benchmark_df.write.parquet(str(output_dir / "benchmark.parquet"))
    return str(output_dir)


def test_pipeline_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    rng = random.Random(0)
    clean_texts = {doc_id: random_text(rng, 150) for doc_id in range(30)}
    passage = f"({random_text(rng, 60)})"
    benchmark_text = random_text(rng, 20)
    unique_prefixes = {50: f"{random_text(rng, 80)}1", 51: f"{random_text(rng, 80)}2"}
    texts = clean_texts | {
        40: None,
        41: "",
        42: "12 34",
        43: clean_texts[0],
        44: f"{clean_texts[1]} more",
        52: passage,
    }
    texts |= {
        doc_id: prefix + passage for doc_id, prefix in unique_prefixes.items()
    } | {60: f"{random_text(rng, 50)} {benchmark_text}"}
    rows = [
        (
            doc_id,
            text,
            [None, "aa"][doc_id % 2],
            ["web", None][doc_id % 3 == 0],
            len(text or ""),
        )
        for doc_id, text in texts.items()
    ]
    docs = with_dummy_columns(
        create_literal_df(spark, rows, DOCUMENTS_DDL),
        "score spans row copies contaminated component_id",
    )
    input_dir = write_tables(tmp_path, docs, benchmark_text)
    expected_dtypes = docs.dtypes

    expected_ids = set(texts)
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.PIPELINE_STAGES, [{40, 41, 42}, {43, 44}, {52}, {60}]
    ):
        docs, expected_ids = (
            materialize(stage(spark, docs, input_dir)),
            expected_ids - dropped_ids,
        )
        assert docs.dtypes == expected_dtypes
        assert_rows_equal(
            docs.select("doc_id", "score"),
            [(doc_id, "extra") for doc_id in expected_ids],
        )
    assert_rows_equal(
        docs.select("doc_id", "text", "n_chars"),
        [
            (doc_id, text, len(text))
            for doc_id, text in (clean_texts | unique_prefixes).items()
        ],
    )

    mixed_df = corpus_pipeline.run(spark, input_dir)
    assert_rows_equal(mixed_df, corpus_pipeline.mix_to_weights(spark, docs, input_dir))
    assert max(Counter(row.doc_id for row in mixed_df.collect()).values()) == 2


@pytest.mark.parametrize(
    "rows",
    [[], [(None, "no id", None, None, None), *[(1, "twice", None, None, None)] * 2]],
)
def test_pipeline_handles_empty_input_and_null_values(spark, tmp_path, rows):
    mixed_df = corpus_pipeline.run(
        spark,
        write_tables(tmp_path, create_literal_df(spark, rows, DOCUMENTS_DDL), None),
    )
    assert set(map(tuple, mixed_df.collect())) == set(rows)
