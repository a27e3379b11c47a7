"""Predict a product's category from its name using multinomial naive Bayes.

The model is a table of word counts joined to the tokenized names, so it scales to any vocabulary size.
"""

import math
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    col,
    count,
    element_at,
    exp,
    lit,
    log,
    lower,
    posexplode_outer,
    regexp_extract_all,
    zeroifnull,
)

from tallyhouse.functions.moments import timestamp_ntz_literal
from tallyhouse.functions.text import get_first_matching_label
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import materialize
from tallyhouse.warehouse.staging import CATEGORIES, with_std_category

# Additive smoothing, so a word unseen in a category never gives that category zero probability.
SMOOTHING = 0.1

_CATEGORY_NAMES = list(CATEGORIES.values())


def suggest_categories(products: DataFrame, test_from: datetime) -> DataFrame:
    """Return the predicted category and its probability for each product in a single extract.

    The model is trained on products with a known category that were created before ``test_from``.
    """
    data_role = get_first_matching_label(
        {
            "unlabeled": col("std_category").isNull(),
            "train": col("creation_date") < timestamp_ntz_literal(test_from),
            "test": lit(True),
        }
    )
    # Extract only alphabetic tokens, since model numbers do not predict the category.
    tokens = with_std_category(products).select(
        "product_id",
        col("std_category").alias("known_category"),
        data_role.alias("data_role"),
        posexplode_outer(
            regexp_extract_all(lower("product_name"), lit(r"(\p{L}+)"))
        ).alias("place", "word"),
    )
    train_df = tokens.where("data_role = 'train'")
    class_counts = dict(
        train_df.where("coalesce(place, 0) = 0")
        .groupBy("known_category")
        .count()
        .collect()
    )

    token_scores = lookup_join(
        tokens, _compute_log_likelihoods(train_df), ["word"], "left"
    )
    scores = [
        zeroifnull(F.sum(name)).cast("double")
        + math.log(class_counts.get(name, 0) + SMOOTHING)
        for name in _CATEGORY_NAMES
    ]
    scored = token_scores.groupBy("product_id", "known_category", "data_role").agg(
        array(*scores).alias("scores")
    )
    max_score = array_max("scores")
    return scored.withColumns(
        {
            "predicted_category": element_at(
                lit(_CATEGORY_NAMES), array_position("scores", max_score).cast("int")
            ),
            "confidence": 1
            / aggregate(
                "scores", lit(0.0), lambda acc, score: acc + exp(score - max_score)
            ),
        }
    ).drop("scores")


def _compute_log_likelihoods(train_df: DataFrame) -> DataFrame:
    """Return per-word log-likelihoods, one column per category. Decimals keep their sums independent of row order."""
    counts = (
        train_df.where(col("word").isNotNull())
        .groupBy("word")
        .pivot("known_category", _CATEGORY_NAMES)
        .count()
    )
    counts = materialize(counts.fillna(0), "word-counts")
    vocab_size, *totals = counts.agg(
        count("*"), *(zeroifnull(F.sum(name)) for name in _CATEGORY_NAMES)
    ).first()
    likelihoods = {
        name: (col(name) + SMOOTHING) / (total + SMOOTHING * (vocab_size + 1))
        for name, total in zip(_CATEGORY_NAMES, totals)
    }
    return counts.withColumns(
        {
            name: log(likelihood).cast("decimal(18,12)")
            for name, likelihood in likelihoods.items()
        }
    )
