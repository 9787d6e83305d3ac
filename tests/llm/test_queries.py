"""Test the built-in queries and the pipeline on the sample tables and on synthetic cases."""

import random
import zlib
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from reachwise.llm import queries, queries_sql
from tests.helpers import assert_same_rows, collect_by_key, collect_column
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text


def sql(data_dir: str, statement: str, result=None) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "labels", "benchmark", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        if result is not None:
            connection.register("result", result.toArrow())
        return connection.sql(statement).to_arrow_table()


def fetch_first_row(data_dir: str, statement: str, result) -> list:
    return [values[0].as_py() for values in sql(data_dir, statement, result).columns]


@pytest.mark.parametrize(
    "name", ["benchmark_contamination", "similar_documents", "deduplicated_substrings"]
)
def test_queries_match_reference_sql(spark, small_dir, name):
    expected = sql(small_dir, getattr(queries_sql, name.upper()))
    assert_same_rows(getattr(queries, name)(spark, small_dir), expected)


def test_all_texts_round_trip_and_token_counts_match(spark, tiny_dir):
    encoded = queries.piece_segmentations(spark, tiny_dir)
    assert set(collect_column(encoded, "round_trip")) == {True}
    token_counts = queries.document_token_counts(spark, tiny_dir)
    assert_same_rows(
        *(result.select("doc_id", "n_tokens") for result in (encoded, token_counts))
    )


def test_language_model_outperforms_unigram_baseline_on_held_out_texts(
    spark, small_dir
):
    rows = queries.language_model_scores(spark, small_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 7 == 2) for row in rows
    )
    assert {row.train_tokens for row in rows} == {
        sum(r.n_tokens for r in rows if not r.held_out)
    }
    above_baseline = [row.score > row.base_score for row in rows if row.held_out]
    assert sum(above_baseline) > 0.9 * len(above_baseline)


def test_language_detection_accuracy_on_held_out_texts(spark, small_dir):
    statement = (
        "SELECT avg((lang = lang_pred)::INT) FROM result JOIN documents USING (doc_id)"
    )
    result = queries.document_languages(spark, small_dir).filter("held_out")
    assert fetch_first_row(small_dir, statement, result)[0] > 0.98


def test_toxicity_recall_and_false_positive_rate_on_held_out_texts(spark, small_dir):
    statement = """SELECT avg(predicted) FILTER (toxic = 1), avg(predicted) FILTER (toxic = 0)
                   FROM result JOIN labels USING (doc_id) WHERE held_out"""
    recall, false_positive_rate = fetch_first_row(
        small_dir, statement, queries.toxicity_scores(spark, small_dir)
    )
    assert recall > 0.7 and false_positive_rate < 0.02


def test_all_archived_pages_round_trip(spark, tiny_dir):
    actual = queries.archived_pages(spark, tiny_dir).filter("digest_matches")
    expected = sql(tiny_dir, "SELECT page_id, strlen(html) AS payload_bytes FROM pages")
    assert_same_rows(actual.select("page_id", "payload_bytes"), expected)


def test_removes_all_words_from_later_duplicates_of_long_texts(spark, tiny_dir):
    statement = r"""SELECT count(*), count(*) FILTER (regexp_matches(text, '\S')) FROM result
        WHERE doc_id IN (SELECT doc_id FROM documents WHERE n_chars > 1000
                         QUALIFY doc_id > min(doc_id) OVER (PARTITION BY text))"""
    n_duplicates, n_non_blank = fetch_first_row(
        tiny_dir, statement, queries.repeated_passages(spark, tiny_dir)
    )
    assert n_duplicates > 0 == n_non_blank


def write_tables(data_dir: Path, texts: dict, labels: dict, benchmark_text: str) -> str:
    """Write the input tables, duplicating the last document and adding a conflicting column."""
    ids = [*texts, *list(texts)[-1:]]
    text_array = pa.array([texts[doc_id] for doc_id in ids], pa.string())
    long_type = pa.int64()
    tables = {
        "documents": {
            "doc_id": pa.array(ids, long_type),
            "text": text_array,
            "n_chars": pa.compute.utf8_length(text_array).cast(long_type),
            "predicted": pa.array(["mine"] * len(ids), pa.string()),
        },
        "labels": {
            "doc_id": pa.array(labels, long_type),
            "toxic": pa.array(labels.values(), pa.int32()),
        },
        "benchmark": {"item_id": [1], "text": [benchmark_text]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


def test_each_pipeline_stage_removes_its_injected_cases(spark, tmp_path):
    """The insult is made up for the test."""
    rng = random.Random(1)
    passage = generate_text(-1, 60)
    benchmark_text = generate_text(-200, 20)
    texts = {n: generate_text(1000 + n, rng.randint(60, 120)) for n in range(150)}
    labels = {n: int(n % 3 == 0) for n in range(120)}
    for n in range(0, 150, 3):
        texts[n] += ". You wazzockhead."
    base_texts = dict(texts)
    texts |= {
        200: texts[1],
        201: f"{texts[2]} more",
        202: f"{generate_text(202, 40)} {benchmark_text}",
    }
    texts |= {n: f"{generate_text(n, 40)} {passage}" for n in (203, 204)}
    texts |= dict(enumerate(EDGE_CASE_TEXTS[:-1], 300)) | {None: generate_text(205, 30)}

    rows = collect_by_key(
        corpus_pipeline.run(
            spark, write_tables(tmp_path, texts, labels, benchmark_text)
        ),
        "doc_id",
    )
    expected = {n: text for n, text in texts.items() if n not in (200, 201, 202)}
    expected = {n: text for n, text in expected.items() if n not in base_texts or n % 3}
    expected[204] = f"{generate_text(204, 40)} "
    assert {n: row.text for n, row in rows.items()} == expected
    assert rows[204].n_chars == len(expected[204]) and rows[300].token_ids == []
    assert all(row.round_trip and row.predicted == "mine" for row in rows.values())


def test_pipeline_handles_empty_inputs(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(tmp_path, {}, {}, "")).collect() == []
    )
