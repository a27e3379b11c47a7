"""Helpers for reading corpus tables and sampling them deterministically."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)

from tallyhouse.sources.filesystem import escape_glob

# Training runs many short iterations on a bounded sample, so more tasks would only add overhead.
TRAINING_TASKS = 6

_DRAWS = 2**52


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents`` (doc_id, text, lang, ...), ``labels`` (doc_id, quality, toxic) or ``benchmark`` (item_id, text)."""
    return spark.read.parquet(escape_glob(f"{data_dir}/{name}.parquet"))


def sanitize_text(column: str = "text") -> Column:
    """Replace invalid UTF-8 in a text column and convert nulls to empty strings."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def select_id_and_text(documents: DataFrame, *extra_cols: Column | str) -> DataFrame:
    return documents.select(
        col("doc_id").cast("long").alias("doc_id"),
        *extra_cols,
        sanitize_text().alias("text"),
    )


def sample_by_hash(df: DataFrame, max_rows: int) -> DataFrame:
    """Return up to ``max_rows`` rows with the smallest hashes, independent of row order and partitioning."""
    row_hash = pmod(xxhash64(*df.columns), lit(_DRAWS))
    # Without this pre-filter, every partition would send its own top rows to the task that applies the global limit.
    prefilter_fraction = min(1.0, (1.2 * max_rows + 100) / max(df.count(), 1))
    return (
        df.where(row_hash < int(prefilter_fraction * _DRAWS))
        .orderBy(row_hash)
        .limit(max_rows)
    )


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` labelled documents and return ``text`` and ``label``, deduplicated by text.

    Rows with a null id or a label other than 0 or 1 are ignored. Conflicting labels resolve to 1.
    """
    texts = select_id_and_text(documents)
    valid = labels.select("doc_id", col(label_col).cast("int").alias("label")).where(
        "label IN (0, 1)"
    )
    valid = (
        valid.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(texts.select("doc_id").distinct(), "doc_id")
    )
    sampled_labels = broadcast(sample_by_hash(valid, max_rows))
    return (
        texts.join(sampled_labels, "doc_id")
        .groupBy("text")
        .agg(F.max("label").alias("label"))
    )


def is_calibration_fold() -> Column:
    """Check whether a labelled text is in the 25% held out from training for calibration."""
    return pmod(xxhash64("text"), lit(4)) == 0
