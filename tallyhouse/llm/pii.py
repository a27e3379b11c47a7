"""PII detection with weak supervision, requiring no labeled examples.

Format, gazetteer and context labelers vote on every candidate span in the corpus. Expectation-maximization estimates
each labeler's reliability from the frequencies of the vote patterns (Dawid and Skene, 1979). This gives each candidate
a probability, which is used as a soft label to train a logistic regression on the span's votes, shape and context
(Ratner et al., 2016). Emails, IP addresses, card numbers and international phone numbers that match their strict
formats are always reported. The classifier only adds spans that do not overlap them.

A null text is treated as empty and has no spans. Long texts are not truncated. Every row produces a result, including
duplicates and rows with a null id. When classifier spans overlap, the more probable one is kept, with ties going to the
earlier one. A model trained without any candidates weights all votes equally.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from tallyhouse.llm.corpus import select_id_and_text, sanitize_text
from tallyhouse.llm.logistic import (
    FEATURES_FIELD,
    LinearModel,
    sigmoid,
    build_sparse_vectors,
)
from tallyhouse.llm.pii_labelers import FEATURE_COUNT, KINDS, LABELERS, find_candidates
from tallyhouse.llm.ragged import Ragged
from tallyhouse.llm.tasks import (
    Columns,
    Workspace,
    map_partitions,
    map_texts,
    split_text_batches,
)
from tallyhouse.llm.text import Texts

# Prior accuracy of a labeler. The prior's pseudo-count is PRIOR_SHARE of the labeler's votes plus PRIOR_VOTES, because
# agreement alone cannot distinguish an accurate labeler from one that merely votes with the majority.
PRIOR_RELIABILITY = 0.8
PRIOR_SHARE, PRIOR_VOTES = 0.25, 10
MIN_PROBABILITY = 0.7

_EXAMPLES_PER_TASK = 500_000
_SPANS_SCHEMA = "spans array<struct<kind: string, start: long, end: long, certain: boolean, probability: double>>"


@dataclass(frozen=True)
class SpanModel:
    # Estimated accuracy of each labeler when it does not abstain.
    reliabilities: dict[str, float]
    classifier: LinearModel


def train_span_model(documents: DataFrame) -> SpanModel:
    """Train a model on all candidate spans in the ``text`` column."""
    with Workspace(documents.sparkSession) as workspace:
        schema = "votes array<tinyint>, indices array<int>, n long"
        partial_counts = map_partitions(
            documents.select(sanitize_text().alias("text")), _count_candidates, schema
        )
        candidates = workspace.store(
            partial_counts.groupBy("votes", "indices").agg(F.sum("n").alias("n"))
        )
        # Safe to collect: there are at most 3 ** len(LABELERS) vote patterns.
        patterns = sorted(
            candidates.groupBy("votes").agg(F.sum("n"), count("*")).collect()
        )
        votes = np.array([pattern[0] for pattern in patterns]).reshape(
            -1, len(LABELERS)
        )
        reliabilities = estimate_reliabilities(
            votes, np.array([pattern[1] for pattern in patterns])
        )
        vote_weights = np.log(reliabilities / (1 - reliabilities))

        if patterns:
            n_partitions = (
                sum(pattern[2] for pattern in patterns) // _EXAMPLES_PER_TASK + 1
            )
            schema = (
                StructType([FEATURES_FIELD])
                .add("label", "double")
                .add("weight", "double")
            )
            examples = map_partitions(
                candidates.coalesce(n_partitions),
                partial(_soft_examples, vote_weights),
                schema,
            )
            classifier = LinearModel.fit(workspace.store(examples), penalty=1e-3)
        else:
            signed_weights = np.outer(vote_weights, [-1, 1]).ravel()
            classifier = LinearModel(
                np.pad(signed_weights, (0, FEATURE_COUNT - len(signed_weights))), 0.0
            )
    return SpanModel(
        {labeler.__name__: float(r) for labeler, r in zip(LABELERS, reliabilities)},
        classifier,
    )


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy with EM, given vote patterns (1, -1, or 0 to abstain) and their counts."""
    n_votes = counts @ np.abs(votes)
    pseudo_counts = PRIOR_VOTES + PRIOR_SHARE * n_votes
    reliabilities = np.full(votes.shape[1], PRIOR_RELIABILITY)
    for _ in range(200):
        pii_probability = sigmoid(votes @ np.log(reliabilities / (1 - reliabilities)))[
            :, None
        ]
        n_correct = counts @ (
            (votes > 0) * pii_probability + (votes < 0) * (1 - pii_probability)
        )
        reliabilities = np.maximum(
            (n_correct + pseudo_counts * PRIOR_RELIABILITY) / (n_votes + pseudo_counts),
            0.5,
        )
    return reliabilities


def find_personal_data(
    documents: DataFrame, model: SpanModel, min_probability: float = MIN_PROBABILITY
) -> DataFrame:
    """Return each document's ``doc_id`` and PII ``spans``, sorted by start, then kind. Offsets are in code points."""

    def detect_spans(texts: Texts) -> Columns:
        return [
            [
                _spans(text, model.classifier, min_probability)
                for text in texts.strings.to_pylist()
            ]
        ]

    return map_texts(select_id_and_text(documents), detect_spans, _SPANS_SCHEMA)


def redact_personal_data(
    documents: DataFrame, model: SpanModel, min_probability: float = MIN_PROBABILITY
) -> DataFrame:
    """Return each document's ``doc_id`` and ``text``, with PII spans replaced by placeholders such as ``<email>``."""

    def redact(text: str) -> str:
        parts, cursor = [], 0
        for kind, start, end, *_ in _spans(text, model.classifier, min_probability):
            if start >= cursor:
                parts += [text[cursor:start], f"<{kind}>"]
            cursor = max(cursor, end)
        return "".join(parts) + text[cursor:]

    return map_texts(
        select_id_and_text(documents),
        lambda texts: [list(map(redact, texts.strings.to_pylist()))],
        "text string",
    )


def _count_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for _, texts in split_text_batches(batches):
        spans = (
            span for text in texts.strings.to_pylist() for span in find_candidates(text)
        )
        if counts := Counter(
            (tuple(span.votes), tuple(span.features())) for span in spans
        ):
            yield *map(list, zip(*counts)), list(counts.values())


def _soft_examples(
    vote_weights: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield each candidate once per label, weighted by that label's probability times the candidate's count."""
    for batch in batches:
        pii_probability = sigmoid(
            Ragged.from_lists(batch["votes"]).values.reshape(-1, len(LABELERS))
            @ vote_weights
        )
        indices = Ragged.from_lists(batch["indices"])
        features = build_sparse_vectors(
            indices, np.ones(len(indices.values)), FEATURE_COUNT
        )
        for label, probability in (1.0, pii_probability), (0.0, 1 - pii_probability):
            yield features, np.full(len(indices), label), probability * batch[
                "n"
            ].to_numpy()


def _spans(text: str, classifier: LinearModel, min_probability: float) -> list[tuple]:
    scored = []
    for span in find_candidates(text):
        probability = (
            1.0
            if span.certain
            else sigmoid(classifier.bias + classifier.weights[span.features()].sum())
        )
        if probability >= min_probability:
            scored.append((span, float(probability)))

    selected = []
    covered = np.zeros(len(text) if scored else 0, bool)
    for span, probability in sorted(
        scored, key=lambda entry: (not entry[0].certain, -entry[1], entry[0].start)
    ):
        if span.certain or not covered[span.start : span.end].any():
            covered[span.start : span.end] = True
            selected.append(
                (span.kind, span.start, span.end, span.certain, probability)
            )
    return sorted(selected, key=lambda span: (span[1], KINDS.index(span[0])))
