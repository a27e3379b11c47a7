"""Test the queries and pipeline on the sample corpus against reference SQL, labels and brute-force results."""

import os
import zlib

import duckdb
import numpy as np
import pytest
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tallyhouse.definitions import load_sql_definition
from tallyhouse.llm import queries
from tallyhouse.llm.tasks import store
from tallyhouse.sources.tables import local_table
from tests.llm.corpus import table
from tests.rows import sort_rows, collect_sorted_rows


@pytest.fixture
def ask(larger_sample_dir):
    """Yield a function that runs DuckDB SQL on the sample corpus, optionally registering a DataFrame as ``result``."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for table_name in "documents", "labels", "benchmark":
            connection.read_parquet(
                f"{larger_sample_dir}/{table_name}.parquet"
            ).create_view(table_name)

        def run_sql(sql: str, result_df: DataFrame | None = None) -> list[tuple]:
            if result_df is not None:
                connection.register("result", result_df.toArrow())
            return sort_rows(connection.sql(sql).fetchall())

        yield run_sql


@pytest.fixture
def run(spark, larger_sample_dir):
    return lambda query: query(spark, larger_sample_dir)


def test_near_dedup_matches_reference_sql(ask, run):
    assert collect_sorted_rows(run(queries.near_dedup)) == ask(
        load_sql_definition("near_dedup")
    )


def test_quality_metrics_match_reference_sql_and_predictions_match_labels(ask, run):
    metrics = ask(
        "SELECT * EXCLUDE (kept, probability) FROM result", run(queries.quality_rules)
    )
    assert metrics == ask(load_sql_definition("quality_measures"))
    ((accuracy,),) = ask(
        "SELECT avg((kept = quality)::INT) FROM result JOIN labels USING (doc_id) WHERE NOT base_failed"
    )
    assert accuracy > 0.98


def test_unigram_baseline_matches_reference_sql_and_hidden_state_model_beats_it_on_held_out_texts(
    ask, run
):
    unigram_scores = ask(
        "SELECT * EXCLUDE (score) FROM result", run(queries.language_model_scores)
    )
    assert np.array(unigram_scores) == pytest.approx(
        np.array(ask(load_sql_definition("unigram_scores"))), rel=1e-10
    )
    assert ask(
        "SELECT avg((score > base_score)::INT) > 0.95 FROM result WHERE held_out"
    ) == [(True,)]


def test_perplexity_filter_drops_low_quality_documents(ask, run):
    sql = "SELECT avg(kept::INT), avg(kept::INT) FILTER (quality = 0) FROM result LEFT JOIN labels USING (doc_id)"
    ((overall_keep_rate, low_quality_keep_rate),) = ask(
        sql, run(queries.perplexity_quality)
    )
    assert (
        overall_keep_rate == pytest.approx(0.9, abs=0.01)
        and low_quality_keep_rate < 0.35
    )


def test_toxicity_false_positive_rate_and_recall_on_held_out_texts(ask, run):
    sql = "SELECT toxic, avg(predicted) FROM result JOIN labels USING (doc_id) WHERE held_out GROUP BY toxic"
    (_, false_positive_rate), (_, recall) = ask(sql, run(queries.toxicity))
    assert false_positive_rate < 0.03 and recall > 0.6


def test_language_id_is_accurate_on_held_out_texts(ask, run):
    sql = "SELECT avg((lang = lang_pred)::INT) > 0.99 FROM result JOIN documents USING (doc_id) WHERE held_out"
    assert ask(sql, run(queries.language_id)) == [(True,)]


def test_decontamination_matches_brute_force_search(ask, run):
    contaminated_ids = ask(
        "SELECT DISTINCT doc_id FROM documents d, benchmark b WHERE contains(d.text, b.text)"
    )
    assert (
        contaminated_ids
        and ask(
            "SELECT doc_id FROM result WHERE contaminated", run(queries.decontamination)
        )
        == contaminated_ids
    )


def test_line_dedup_drops_duplicate_documents_and_preserves_distinct_lines(ask, run):
    select_lines_sql = "SELECT DISTINCT trim(unnest(string_split(text, chr(10)))) FROM"
    assert ask(f"{select_lines_sql} result WHERE kept", run(queries.line_dedup)) == ask(
        f"{select_lines_sql} documents"
    )
    duplicate_ids_sql = "SELECT doc_id FROM documents QUALIFY doc_id > min(doc_id) OVER (PARTITION BY text)"
    assert ask(
        f"SELECT DISTINCT kept FROM result WHERE doc_id IN ({duplicate_ids_sql})"
    ) == [(False,)]


def test_pii_spans_are_counted_and_hashed(ask, run):
    sql = """SELECT sum(n_email) > 0, bool_and(n_email = len(string_split(text, '@')) - 1),
        bool_and(base_sha256 = sha256(coalesce(array_to_string(
            regexp_extract_all(spans, '(email|ip|card|phone):[0-9]+:[0-9]+'), ','), '')))
        FROM result JOIN documents USING (doc_id)"""
    assert ask(sql, run(queries.personal_data)) == [(True, True, True)]


def test_packed_chunk_checksums_match_token_ids(ask, run):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
    sql = """SELECT text, list((start, length, ids_crc32))
        FROM result JOIN documents USING (doc_id) GROUP BY doc_id, text"""
    for text, chunks in ask(sql, run(queries.sequence_packing)):
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        assert sum(length for _, length, _ in chunks) == len(token_ids)
        assert all(
            zlib.crc32(token_ids[start : start + length]) == checksum
            for start, length, checksum in chunks
        )


def write_corpus(
    spark, corpus_dir, documents_df: DataFrame, benchmark_texts: list[str]
) -> str:
    documents_df.write.parquet(str(corpus_dir / "documents.parquet"))
    local_table(spark, [], "doc_id long, quality int").write.parquet(
        str(corpus_dir / "labels.parquet")
    )
    local_table(
        spark, enumerate(benchmark_texts), "item_id long, text string"
    ).write.parquet(str(corpus_dir / "benchmark.parquet"))
    return str(corpus_dir)
