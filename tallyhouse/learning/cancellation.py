"""Predict order cancellation using logistic regression on order size and time of day."""

import math
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    cos,
    count,
    count_if,
    exp,
    hour,
    lit,
    log1p,
    minute,
    sin,
    when,
    zeroifnull,
)

from tallyhouse.functions.moments import timestamp_ntz_literal
from tallyhouse.functions.text import get_first_matching_label
from tallyhouse.sources.scratch import materialize
from tallyhouse.warehouse.facts import line_amount
from tallyhouse.warehouse.staging import (
    CANCELLED,
    PENDING,
    valid_lines,
    with_std_status,
)

REGULARIZATION = 0.01
MAX_ITERATIONS = 30
# Time of day is encoded as sine and cosine features with 24-hour and 12-hour periods.
DAILY_HARMONICS = (1, 2)


def predict_cancellation_risk(
    orders: DataFrame, order_items: DataFrame, test_from: datetime
) -> DataFrame:
    """Predict the cancellation probability of each order with a known status in a single extract.

    The model is trained on completed and cancelled orders placed before ``test_from``.
    """
    status = col("std_order_status")
    is_before_cutoff = col("order_date") < timestamp_ntz_literal(test_from)
    data_role = get_first_matching_label(
        {"open": status == PENDING, "train": is_before_cutoff, "test": lit(True)}
    )
    order_totals = (
        valid_lines(order_items)
        .groupBy("order_id")
        .agg(
            count("*").alias("lines"),
            F.sum("quantity").alias("units"),
            F.sum(line_amount()).alias("amount"),
        )
    )
    examples = (
        with_std_status(orders)
        .where(status.isNotNull())
        .join(order_totals, "order_id", "left")
        .select(
            "order_id",
            when(status != PENDING, status == CANCELLED).alias("is_cancelled"),
            data_role.alias("data_role"),
            _build_features().alias("inputs"),
        )
    )
    examples = materialize(examples, "orders")
    probability = _fit_probability_expr(examples.where("data_role = 'train'"))
    return examples.select(
        "order_id", "is_cancelled", "data_role", probability.alias("cancel_probability")
    )


def _build_features() -> Column:
    time_angle = (hour("order_date") + minute("order_date") / 60) * (2 * math.pi / 24)
    return array(
        *(log1p(zeroifnull(column)) for column in ("lines", "units", "amount")),
        col("lines").isNull().cast("double"),
        *(
            trig_fn(time_angle * harmonic)
            for harmonic in DAILY_HARMONICS
            for trig_fn in (sin, cos)
        ),
    )


def _fit_probability_expr(train_df: DataFrame) -> Column:
    """Fit the model and return its predicted probability as a column expression over ``inputs``.

    ``model.transform`` would serialize the model's training summary, including the session, to the executors.
    That fails in any session that has observed a metric, as the load jobs do.
    """
    total_count, cancelled_count = train_df.agg(
        count("*"), count_if("is_cancelled")
    ).first()
    if cancelled_count in (0, total_count):
        # A classifier needs both classes, so fall back to the Laplace-smoothed base rate.
        return lit((cancelled_count + 1) / (total_count + 2))
    labeled = train_df.select(
        array_to_vector("inputs").alias("features"),
        col("is_cancelled").cast("double").alias("label"),
    )
    model = LogisticRegression(
        regParam=REGULARIZATION, maxIter=MAX_ITERATIONS, tol=1e-4
    ).fit(labeled)
    terms = (
        col("inputs")[index] * float(weight)
        for index, weight in enumerate(model.coefficients.toArray())
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
