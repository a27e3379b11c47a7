"""Test toxicity scoring. The insults are synthetic test data and are not aimed at anyone."""

from random import Random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tallyhouse.llm.text import Texts
from tallyhouse.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from tallyhouse.llm.toxicity_features import (
    FEATURE_NAMES,
    Lexicon,
    extract_toxicity_features,
)
from tallyhouse.sources.tables import local_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.rows import sort_rows, collect_sorted_rows

LABELS_SCHEMA = "doc_id long, toxic int"
SYNTHETIC_INSULTS = ["zorkface", "grubnox", "snarfwit"]


def generate_toxic_text(rng: Random, insults: list[str] = SYNTHETIC_INSULTS) -> str:
    return " ".join(f"{generate_text(rng, 25)} {rng.choice(insults)}" for _ in range(4))


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    rng = Random(1)
    texts = [
        generate_text(rng, 100) if doc_id % 4 else generate_toxic_text(rng)
        for doc_id in range(400)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)] + [
        (400, 0),
        (None, 1),
        (5, None),
    ]
    documents_df = with_conflicting_columns(create_documents_df(spark, [*texts, None]))
    return train_toxicity_model(
        documents_df, local_table(spark, labels, LABELS_SCHEMA), trees=5
    )


def test_detects_learned_insults_in_unseen_texts_even_if_inflected_or_obfuscated(
    spark, random, model
):
    variants = SYNTHETIC_INSULTS, ["zorkfaces", "grubnoxy"], ["Z0RKF@CE", "$n4rfw1t"]
    texts = [
        generate_toxic_text(random, insults) for insults in variants for _ in range(10)
    ]
    scored_df = score_toxicity(
        create_documents_df(
            spark, texts + [generate_text(random, 100) for _ in range(50)]
        ),
        model,
    )
    assert collect_sorted_rows(scored_df.where("predicted = 1"), "doc_id") == [
        (doc_id,) for doc_id in range(30)
    ]


def test_edge_case_rows_get_low_scores(spark, random, model):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(random, 200_000)]),
        (None, "ba"),
        (None, "ba"),
    ]
    scored_rows = collect_sorted_rows(
        score_toxicity(with_conflicting_columns(table(spark, rows)), model)
    )
    assert [row[0] for row in scored_rows] == [row[0] for row in sort_rows(rows)]
    assert all(
        0 <= score < 0.5 and predicted == 0 for _, score, predicted in scored_rows
    )


def test_extracted_features_match_expected_values():
    texts = Texts(
        pa.array(["YOU are an 1d1ot!!", "idiot sooo f*ne says nobody to you", "moron"])
    )
    empty_lexicon = Lexicon(pd.Index([], np.int64), np.zeros((1, 1)))
    features = dict(
        zip(FEATURE_NAMES, extract_toxicity_features(texts, empty_lexicon), strict=True)
    )
    expected = {
        "insult_density": [1 / 4, 1 / 8, 1],
        "second_person_rate": [1 / 4, 1 / 8, 0],
        "addressed_hit_rate": [1 / 4, 0, 0],
        "capital_rate": [3 / 11, 0, 0],
        "exclamation_rate": [2 / 4, 0, 0],
        "lookalike_rate": [2 / 4, 0, 0],
        "masking_rate": [0, 1 / 8, 0],
        "stretching_rate": [0, 1 / 8, 0],
    }
    assert {name: features[name].tolist() for name in expected} == expected


@pytest.mark.parametrize("labels, score", [([], 0), ([(0, 0)], 0), ([(0, 1)], 1)])
def test_score_is_constant_when_labels_lack_a_class(spark, labels, score):
    documents_df = create_documents_df(spark, ["ba", None])
    constant_model = train_toxicity_model(
        documents_df, local_table(spark, labels, LABELS_SCHEMA)
    )
    assert collect_sorted_rows(score_toxicity(documents_df, constant_model)) == [
        (0, score, score),
        (1, score, score),
    ]


def test_trains_on_only_two_labelled_texts(spark):
    documents_df = create_documents_df(spark, ["ba", "de"])
    minimal_model = train_toxicity_model(
        documents_df, local_table(spark, [(0, 0), (1, 1)], LABELS_SCHEMA), trees=2
    )
    assert (
        score_toxicity(documents_df, minimal_model)
        .where("score BETWEEN 0 AND 1")
        .count()
        == 2
    )


def test_empty_input_returns_no_rows(spark, model):
    assert score_toxicity(table(spark, []), model).isEmpty()
