"""Entry points that run each operator on the full corpus in a data directory, with production parameters."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    concat_ws,
    crc32,
    sha2,
    transform,
)

from tallyhouse.llm import kneser_ney
from tallyhouse.llm.bottom_k import SimilarityConfig
from tallyhouse.llm.corpus import read_corpus_table
from tallyhouse.llm.decontamination import flag_contamination
from tallyhouse.llm.hidden_markov import score_likelihood, train_language_model
from tallyhouse.llm.language_id import identify_languages, train_language_profiles
from tallyhouse.llm.line_dedup import remove_shared_blocks
from tallyhouse.llm.near_dedup import find_near_duplicates
from tallyhouse.llm.packing import Capacity, pack_pieces
from tallyhouse.llm.pii import find_personal_data, train_span_model
from tallyhouse.llm.pii_labelers import STRICT_KINDS
from tallyhouse.llm.quality_rules import score_quality, train_quality_model
from tallyhouse.llm.tokenizing import tokenize_into_chunks
from tallyhouse.llm.toxicity import score_toxicity, train_toxicity_model

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 2
SEQUENCE_CAPACITY = Capacity(tokens=1024)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove blocks of lines that also appear in an earlier document."""
    return remove_shared_blocks(read_corpus_table(spark, data_dir, "documents"))


def perplexity_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document perplexity with a trigram model trained on trusted text, and apply per-language thresholds."""
    documents, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = kneser_ney.train_ngram_model(
        kneser_ney.select_trusted_texts(documents, labels)
    )
    return kneser_ney.threshold_by_language(
        kneser_ney.score_perplexity(documents, model)
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.8 on two-word shingles."""
    return find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=2),
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability. One fifth of the labels are held out from training."""
    documents, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _is_held_out(folds=5, fold=0)
    model = train_toxicity_model(documents, labels.where(~held_out))
    return score_toxicity(documents, model).select(
        "doc_id", held_out, "score", "predicted"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's length and repetition metrics, quality probability and ``kept`` flag."""
    documents, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return score_quality(documents, train_quality_model(documents, labels))


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum of its token ids."""
    chunks_df = tokenize_training_chunks(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )
    return pack_pieces(
        chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_CAPACITY
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One third of the documents are held out from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = _is_held_out(folds=3, fold=1)
    profiles = train_language_profiles(documents.where(~held_out))
    return identify_languages(documents, profiles).select(
        "doc_id", held_out, "lang_pred", "score"
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, and report the supporting evidence."""
    return flag_contamination(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the strict-format matches."""
    documents = read_corpus_table(spark, data_dir, "documents")
    pii_df = find_personal_data(documents, train_span_model(documents))
    strict_spans = F.filter("spans", lambda span: span.certain)

    def count_strict_spans(kind: str) -> Column:
        return (
            array_size(F.filter(strict_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    digest = sha2(serialize_spans(strict_spans), 256).alias("base_sha256")
    return pii_df.select(
        "doc_id",
        *map(count_strict_spans, STRICT_KINDS),
        digest,
        serialize_spans(col("spans")).alias("spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's log probability under a hidden Markov model. One fifth of the documents are held out."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = _is_held_out(folds=5, fold=1)
    scored_df = score_likelihood(
        documents, train_language_model(documents.where(~held_out))
    )
    return scored_df.select(
        "doc_id", held_out, "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def tokenize_training_chunks(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into chunks that fit a training sequence. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return tokenize_into_chunks(
        documents, tokenizer_path, END_OF_DOCUMENT_ID, SEQUENCE_CAPACITY.tokens
    )


def _is_held_out(folds: int, fold: int) -> Column:
    """Flag rows in the held-out fold. A null ``doc_id`` gives null, so those rows are also excluded from training."""
    return (crc32(col("doc_id").cast("string")) % folds == fold).alias("held_out")
