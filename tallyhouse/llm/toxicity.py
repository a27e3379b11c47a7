"""Toxicity scores from gradient-boosted trees over dense features, with isotonic calibration.

The lexicon and trees are trained on a bounded sample of labelled texts. A quarter of it is held out from the trees
for calibration. Scoring is a single pass with no shuffle: features are extracted in Arrow batches and the trees run
in the JVM.

Features use only the text. Null texts are scored as empty strings, and long texts are not truncated. All rows are
scored, including duplicates and rows with a null id. If the sample contains only one class, every score equals that
label; if it is empty, every score is 0. A score of exactly 0.5 is classified as toxic.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, desc, lit, pmod, when

from tallyhouse.llm.corpus import (
    TRAINING_TASKS,
    is_calibration_fold,
    select_id_and_text,
    sample_labelled_texts,
)
from tallyhouse.llm.ragged import Ragged
from tallyhouse.llm.tasks import (
    Columns,
    Workspace,
    map_partitions,
    map_texts,
    split_text_batches,
)
from tallyhouse.llm.toxicity_features import (
    FEATURE_NAMES,
    TIER_THRESHOLDS,
    Lexicon,
    extract_lexicon_keys,
    extract_toxicity_features,
)

MAX_LEXICON_ENTRIES = 50_000
LEXICON_FOLDS = 7
# Cap on the occurrences a single text can contribute to a lexicon entry.
MAX_OCCURRENCES_PER_TEXT = 3
MIN_TOXIC_SCORE = 0.5

_FEATURE_SCHEMA = ", ".join(f"{name} double" for name in FEATURE_NAMES)


@dataclass(frozen=True)
class ToxicityModel:
    toxic_share: float
    lexicon: Lexicon | None = None
    # Pipeline that maps the features to a calibrated score.
    stages: PipelineModel | None = None


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_samples: int = 12_000,
    trees: int = 25,
    max_depth: int = 3,
) -> ToxicityModel:
    """Train a model to predict ``labels.toxic`` on at most ``max_samples`` labelled documents."""
    with Workspace(documents.sparkSession) as workspace:
        sample = sample_labelled_texts(
            documents, labels, "toxic", max_samples
        ).repartition(TRAINING_TASKS)
        fold = pmod(F.hash("text"), lit(LEXICON_FOLDS))
        sample = workspace.store(
            sample.withColumns({"spare": is_calibration_fold(), "fold": fold})
        )
        counts = {
            (row.spare, row.label): row["count"]
            for row in sample.groupBy("spare", "label").count().collect()
        }
        toxic_share = sum(count for (_, label), count in counts.items() if label) / max(
            sum(counts.values()), 1
        )
        if toxic_share in (0, 1):
            return ToxicityModel(toxic_share)

        lexicon = _learn_lexicon(sample, toxic_share)

        def featurize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch, texts in split_text_batches(batches):
                yield batch["label"], batch["spare"], *extract_toxicity_features(
                    texts, lexicon, batch["fold"].to_numpy()
                )

        # One sorted partition makes training independent of the corpus layout. This is safe as the sample is bounded.
        features = map_partitions(
            sample, featurize_partition, f"label int, spare boolean, {_FEATURE_SCHEMA}"
        )
        features = workspace.store(
            features.repartition(1).sortWithinPartitions(*features.columns)
        )
        assembler = VectorAssembler(inputCols=FEATURE_NAMES, outputCol="features")
        train_df = calibration_df = assembler.transform(features.coalesce(1))
        if len(counts) == 4:
            train_df, calibration_df = train_df.where(
                "NOT spare"
            ), calibration_df.where("spare")

        gbt = GBTClassifier(
            maxIter=trees,
            maxDepth=max_depth,
            maxBins=128,
            featureSubsetStrategy="0.5",
            seed=1,
        )
        gbt_model = gbt.setMinInstancesPerNode(3).setStepSize(0.2).fit(train_df)
        isotonic = IsotonicRegression(
            featuresCol="probability", featureIndex=1, predictionCol="score"
        )
        calibrator = isotonic.fit(gbt_model.transform(calibration_df))
        return ToxicityModel(
            toxic_share, lexicon, PipelineModel([assembler, gbt_model, calibrator])
        )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each document's ``doc_id``, toxicity probability (``score``) and ``predicted`` label (0 or 1)."""
    texts = select_id_and_text(documents)
    lexicon = model.lexicon
    if model.stages is None:
        scored = texts.withColumn("score", lit(float(model.toxic_share)))
    else:
        features = map_texts(
            texts,
            lambda batch: extract_toxicity_features(batch, lexicon),
            _FEATURE_SCHEMA,
        )
        scored = model.stages.transform(features)
    return scored.select(
        "doc_id",
        "score",
        (col("score") >= MIN_TOXIC_SCORE).cast("int").alias("predicted"),
    )


def _learn_lexicon(sample: DataFrame, toxic_share: float) -> Lexicon:
    """Build a lexicon, scoring each entry by how far the Wilson lower bound of its toxic rate exceeds the base rate."""

    def count_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch, texts in split_text_batches(batches):
            classes = 2 * batch["fold"].to_numpy() + batch["label"].to_numpy()
            for keys, occurrences in map(Ragged.tally, extract_lexicon_keys(texts)):
                yield keys.values.view(np.int64), classes[keys.owners], np.minimum(
                    occurrences, MAX_OCCURRENCES_PER_TEXT
                )

    def compute_strength(
        toxic: Column | np.ndarray, non_toxic: Column | np.ndarray
    ) -> Column | np.ndarray:
        total = toxic + non_toxic
        wilson_lower_bound = (
            toxic + 2 - 2 * (toxic * non_toxic / (total + 1e-9) + 1) ** 0.5
        ) / (total + 4)
        return (wilson_lower_bound - toxic_share) / (1 - toxic_share)

    def sum_occurrences_if(condition: Column) -> Column:
        return F.sum(when(condition, col("uses")).otherwise(0))

    is_toxic = col("class") % 2 == 1
    counts = map_partitions(
        sample, count_occurrences, "key long, class int, uses int"
    ).groupBy("key")
    counts = counts.agg(
        array(
            *(
                sum_occurrences_if(col("class") == class_id)
                for class_id in range(2 * LEXICON_FOLDS)
            )
        ).alias("uses"),
        compute_strength(
            sum_occurrences_if(is_toxic), sum_occurrences_if(~is_toxic)
        ).alias("strength"),
        count_if(is_toxic).alias("toxic_texts"),
    )
    candidates = counts.where("toxic_texts > 1 AND strength > 0").orderBy(
        desc("strength"), "key"
    )
    entries = candidates.limit(MAX_LEXICON_ENTRIES).toArrow()

    fold_counts = Ragged.from_lists(entries["uses"].combine_chunks()).values.reshape(
        -1, LEXICON_FOLDS, 2
    )
    out_of_fold_counts = fold_counts.sum(axis=1, keepdims=True) - np.pad(
        fold_counts, [(0, 0), (0, 1), (0, 0)]
    )
    strengths = np.pad(
        compute_strength(out_of_fold_counts[..., 1], out_of_fold_counts[..., 0]),
        [(0, 1), (0, 0)],
    )
    strengths[strengths < TIER_THRESHOLDS[0]] = 0
    return Lexicon(pd.Index(entries["key"].to_numpy()), strengths.astype(np.float32))
