"""Tests for the built-in queries and the corpus pipeline on typical, edge-case and empty tables."""

import re
import zlib

import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from pulsemill.llm import queries
from pulsemill.llm.__main__ import main
from pulsemill.llm.chat import format_conversations
from pulsemill.llm.urls import classify_urls
from pulsemill.workspace import materialize
from tests.builders import settings, table
from tests.comparison import assert_rows_equal, collect_records, collect_rows
from tests.llm.builders import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    with_clashing_columns,
)

PREDICTION_SCHEMA = "doc_id:bigint,held_out:boolean,score:double,predicted:int"
EXPECTED_SCHEMAS = {
    queries.benchmark_leaks: "doc_id:bigint,item_id:bigint,similarity:double",
    queries.language_model_scores: "doc_id:bigint,held_out:boolean,n_tokens:bigint,n_known:bigint,"
    "train_tokens:bigint,base_score:double,score:double",
    queries.personal_data: "doc_id:bigint,n_email:bigint,n_ip:bigint,n_card:bigint,n_phone:bigint,"
    "base_sha256:string,spans:string",
    queries.quality_scores: PREDICTION_SCHEMA,
    queries.quality_verdicts: "doc_id:bigint,n_words:bigint,word_chars:bigint,n_symbols:bigint,"
    "n_dup_lines:bigint,n_repeat_words:bigint,base_failed:boolean,kept:boolean",
    queries.packed_pieces: "doc_id:bigint,piece:int,start:bigint,length:bigint,ids_crc32:bigint,"
    "sequence_id:bigint,offset:bigint",
    queries.toxicity_scores: PREDICTION_SCHEMA,
    queries.near_duplicate_components: "doc_id:bigint,fingerprint:string,component_id:bigint",
}
# Synthetic documents: clean text, an insult, a near-duplicate, a benchmark leak and an email address.
SAMPLE_DOCS = [
    (1, random_text(1, 3000)),
    (2, f"{random_text(2, 50)}. You stupid idiot!"),
    (3, random_text(1, 3000) + " more"),
    (4, f"{random_text(4, 50)} {random_text('item', 20)}"),
    (6, "write to ann@example.com"),
]


def write_tables(spark, output_dir, rows):
    tables = {
        "documents": with_clashing_columns(
            documents(spark, rows), "score", "pii", "fingerprint"
        ),
        "labels": table(
            spark, "doc_id long, quality int, toxic int", [(1, 1, 0), (2, None, 1)]
        ),
        "benchmark": table(
            spark, "item_id long, text string", [(1, random_text("item", 20))]
        ),
    }
    for name, df in tables.items():
        (df if rows else df.limit(0)).write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory):
    return write_tables(
        spark, tmp_path_factory.mktemp("odd_corpus"), SAMPLE_DOCS + EDGE_CASE_ROWS
    )


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("empty_corpus"), [])


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS)
def test_output_schema_on_edge_case_tables(spark, odd_corpus, query):
    result_df = query(spark, odd_corpus)
    assert result_df.schema.simpleString().startswith(
        f"struct<{EXPECTED_SCHEMAS[query]}"
    )
    rows = collect_rows(result_df.dropna(subset="doc_id"))
    assert rows and not any(None in row for row in rows)


@pytest.mark.parametrize(
    ("query", "label", "fold", "folds"),
    [
        (queries.quality_scores, "quality", 2, 4),
        (queries.toxicity_scores, "toxic", 0, 5),
    ],
)
def test_predicts_held_out_labels(spark, large_dir, query, label, fold, folds):
    labeled_df = query(spark, large_dir).join(
        queries.table(spark, large_dir, "labels"), "doc_id"
    )
    rows = collect_records(labeled_df)
    held_out = [
        row for row in rows if zlib.crc32(b"%d" % row["doc_id"]) % folds == fold
    ]
    assert held_out == [row for row in rows if row["held_out"]]
    for true_label in (0, 1):
        is_correct = [
            row["predicted"] == true_label
            for row in held_out
            if row[label] == true_label
        ]
        assert sum(is_correct) / len(is_correct) > 0.9


def test_native_operators_avoid_python_udfs_and_prune_columns(spark, data_dir, capsys):
    pages_df, turns_df = (
        queries.table(spark, data_dir, name) for name in ("pages", "conversations")
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        queries.benchmark_leaks(spark, data_dir).explain()
        queries.quality_verdicts(spark, data_dir).explain()
        classify_urls(pages_df, pages_df.where("page_id < 9")).select(
            "page_id", "verdict"
        ).explain()
        format_conversations(turns_df).explain()
    plans = capsys.readouterr().out
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop|html:string|lang:string", plans
    )


def test_each_pipeline_stage_produces_expected_output(spark, odd_corpus):
    docs_df = original_df = queries.table(spark, odd_corpus, "documents")
    dropped_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df = docs_df
        docs_df = materialize(stage(spark, docs_df, odd_corpus))
        assert docs_df.dtypes == original_df.dtypes
        dropped_ids[name] = collect_rows(
            input_df.select("doc_id").exceptAll(docs_df.select("doc_id"))
        )
    assert_rows_equal(
        dropped_ids.pop("near_duplicates"), zip([3, 9002, 9003, 9006, None])
    )
    assert dropped_ids == {"toxicity": [(2,)], "decontamination": [(4,)], "pii": []}
    assert_rows_equal(
        docs_df.where("doc_id = 6").select("text", "n_chars"),
        [("write to [EMAIL]", 16)],
    )
    first_pieces_df = corpus_pipeline.run(spark, odd_corpus).where(col("piece") == 0)
    assert_rows_equal(
        first_pieces_df.select("doc_id"), collect_rows(docs_df.select("doc_id"))
    )


def test_pipeline_handles_empty_tables(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []


def test_cli_writes_query_result(spark, odd_corpus, root):
    main(["packed_pieces", "--tables", odd_corpus, "--output", f"{root}/pieces"])
    pieces_df = spark.read.parquet(f"{root}/pieces")
    assert pieces_df.where("piece = 0").count() == len(SAMPLE_DOCS + EDGE_CASE_ROWS)
