"""Detect verbatim or paraphrased benchmark items in a corpus.

Every document passage is searched against the benchmark in a latent semantic space. Each candidate is verified using
the longest common subsequence (LCS) of the item and the surrounding text. An LCS that covers most of the item is
sufficient; lower coverage also requires the item's answer to appear nearby. Coverage is the smaller of the fractions by
term count and by IDF weight, so common words alone cannot cause a match. Case and punctuation are ignored.

A verbatim run of sufficient length and IDF weight also flags a document, regardless of coverage. Runs are found by
exact lookup at every term of every document, so they do not depend on the latent search.

The search does not shuffle documents. A large benchmark is processed sequentially in blocks of bounded size.

The benchmark has an integer ``item_id``, a ``text`` and an optional ``answer``. A missing answer defaults to the last
terms of the text. Null items and items with fewer than five terms are too uninformative to match and are skipped. Null
or empty documents are never flagged. Long documents are not truncated. Each row is evaluated on its own text, including
duplicates and rows with a null id. Ties between items are broken by the smallest id.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, struct, xxhash64

from tallyhouse.llm.corpus import select_id_and_text, sanitize_text
from tallyhouse.llm.latent_index import (
    PASSAGE_TERMS,
    LatentIndex,
    Passages,
    extract_terms,
)
from tallyhouse.llm.lookups import nest_document_columns, sparse_join
from tallyhouse.llm.ragged import Ragged, slice_by_size
from tallyhouse.llm.tasks import (
    Columns,
    map_partitions,
    map_texts,
    store,
    split_text_batches,
)
from tallyhouse.llm.text import Texts
from tallyhouse.operators.joins import union_all
from tallyhouse.sources.tables import local_table

MIN_ITEM_TERMS = 5
CLOSING_TERMS = 3

_MATCH_SCHEMA = "doc_id long, text_hash long, item_id long, cosine double, lcs_share double, answer_found boolean"
_CANDIDATE_BATCH_SIZE = 10_000


@dataclass(frozen=True)
class ContaminationConfig:
    # Dimensionality of the latent space, and the maximum number of documents sampled to fit it.
    rank: int = 160
    max_sampled: int = 1000
    min_cosine: float = 0.5
    # Minimum LCS coverage of an item, without and with a matching answer.
    min_share: float = 0.65
    min_share_with_answer: float = 0.45
    # Minimum length and IDF weight of a verbatim run. A term in 15% of all passages has weight 2, and the minimum
    # weight is log 2, so runs of more common terms just need to be longer: 38 terms always suffice.
    min_run_terms: int = 13
    min_run_weight: float = 26.0
    # Maximum benchmark terms held in memory and broadcast at once. A longer item gets its own block.
    block_terms: int = 100_000


def flag_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return each document's ``doc_id``, ``contaminated`` flag, matched item count ``n_items`` and best match."""
    details = struct("item_id", "cosine", "lcs_share", "answer_found")
    matches = find_contamination(documents, benchmark, rules).groupBy(
        "doc_id", "text_hash"
    )
    matches = matches.agg(
        count("*").alias("n"),
        min_by(details, struct(-col("lcs_share"), "item_id")).alias("best"),
    )
    joined = sparse_join(
        select_id_and_text(documents, _text_hash()).drop("text"),
        store(matches),
        ["doc_id", "text_hash"],
    )
    return joined.selectExpr(
        "doc_id", "n IS NOT NULL AS contaminated", "coalesce(n, 0) AS n_items", "best.*"
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return the documents that match no benchmark item, preserving all columns."""
    matches = (
        find_contamination(documents, benchmark, rules)
        .select("doc_id", "text_hash")
        .distinct()
    )
    clean = sparse_join(
        nest_document_columns(documents, text_hash=_text_hash()),
        store(matches),
        ["doc_id", "text_hash"],
        "left_anti",
    )
    return clean.select("document.*")


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return one row per matching (document, item) pair, with ``cosine``, ``lcs_share`` and ``answer_found``."""
    spark = documents.sparkSession
    texts = select_id_and_text(documents, _text_hash())
    match_dfs = [local_table(spark, [], _MATCH_SCHEMA)]
    for items in _iter_benchmark_blocks(benchmark, rules.block_terms):
        index = LatentIndex.fit(
            texts, [item.text for item in items], rules.rank, rules.max_sampled
        )
        matcher = spark.sparkContext.broadcast(_BenchmarkMatcher(rules, index, items))
        match_dfs.append(
            store(
                map_partitions(texts, partial(_match_batches, matcher), _MATCH_SCHEMA)
            )
        )
        matcher.unpersist()
    agg_exprs = (
        F.max(name).alias(name) for name in ("cosine", "lcs_share", "answer_found")
    )
    return (
        union_all(match_dfs).groupBy("doc_id", "text_hash", "item_id").agg(*agg_exprs)
    )


def compute_lcs_share(
    item: np.ndarray, weights: np.ndarray, region: np.ndarray
) -> float:
    """Return the smaller of the item's unweighted and weighted LCS coverage in ``region``."""
    shares = np.stack(
        [np.full(len(item), 1 / len(item)), weights / weights.sum(dtype=np.float64)],
        axis=1,
    )
    dp = np.zeros((len(region) + 1, 2))
    for term, share in zip(item, shares):
        positions = np.flatnonzero(region == term)
        if len(positions):
            dp[positions + 1] = np.maximum(dp[positions + 1], dp[positions] + share)
            np.maximum.accumulate(dp, out=dp)
    return round(float(dp[-1].min()), 6)


def _text_hash() -> Column:
    return xxhash64(sanitize_text()).alias("text_hash")


def _iter_benchmark_blocks(
    benchmark: DataFrame, max_block_terms: int
) -> Iterator[list[Row]]:
    answer = sanitize_text("answer") if "answer" in benchmark.columns else lit("")
    item = struct(
        col("item_id").cast("long").alias("item_id"),
        sanitize_text().alias("text"),
        answer.alias("answer"),
    )
    items = benchmark.select(item.alias("item"), sanitize_text().alias("text"))
    items = map_texts(items, lambda texts: [extract_terms(texts).sizes], "n_terms long")
    block, total_terms = [], 0
    for item, n_terms in store(
        items.where(col("n_terms") >= MIN_ITEM_TERMS)
    ).toLocalIterator():
        if block and total_terms + n_terms > max_block_terms:
            yield block
            block, total_terms = [], 0
        block.append(item)
        total_terms += n_terms
    if block:
        yield block


def _match_batches(
    matcher: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch, texts in split_text_batches(batches):
        if matches := matcher.value.matches(texts):
            row_indices, *match_columns = map(list, zip(*matches))
            yield batch["doc_id"].take(row_indices), batch["text_hash"].take(
                row_indices
            ), *match_columns


class _TermRunIndex:
    """Index of the shortest run of sufficient length and weight at each item position, keyed by its prefix n-gram."""

    def __init__(self, rules: ContaminationConfig, items: Ragged, weights: np.ndarray):
        self.items = items
        self.opening_terms = rules.min_run_terms
        ngrams = items.ngrams(self.opening_terms)
        starts = items.bounds[ngrams.owners] + ngrams.places
        cum_idf = np.concatenate([[0], np.cumsum(weights, dtype=np.float64)])
        sizes = np.maximum(
            np.searchsorted(cum_idf, cum_idf[starts] + rules.min_run_weight) - starts,
            self.opening_terms,
        )
        runs_by_key: dict[int, dict[tuple, tuple]] = {}
        columns = ngrams.values, ngrams.owners, ngrams.places, sizes
        for key, item, start, size in zip(*map(np.ndarray.tolist, columns)):
            if len(run := items[item][start : start + size]) == size:
                runs_by_key.setdefault(key, {}).setdefault(
                    (item, run.tobytes()), (item, start, size)
                )
        self.keys = pd.Index(np.array(list(runs_by_key), np.uint64))
        self.runs = [tuple(runs.values()) for runs in runs_by_key.values()]

    def find(self, terms: Ragged) -> dict[tuple[int, int], tuple[int, int]]:
        """Map each matching (text, item) pair to the offsets of its first shared run in the text and the item."""
        ngrams = terms.ngrams(self.opening_terms)
        entries = self.keys.get_indexer(ngrams.values)
        hits = np.flatnonzero(entries >= 0)
        texts = np.searchsorted(ngrams.bounds, hits, "right") - 1
        matches = {}
        for text, offset, entry in zip(
            *map(np.ndarray.tolist, (texts, hits - ngrams.bounds[texts], entries[hits]))
        ):
            for item, start, size in self.runs[entry]:
                if (text, item) in matches:
                    continue
                if np.array_equal(
                    terms[text][offset : offset + size],
                    self.items[item][start : start + size],
                ):
                    matches[text, item] = offset, start
        return matches


class _BenchmarkMatcher:
    """Matches texts against one block of benchmark items."""

    def __init__(
        self, rules: ContaminationConfig, index: LatentIndex, items: list[Row]
    ):
        self.rules, self.index = rules, index
        self.item_ids, texts, answers = zip(*items)
        texts, answers = (
            extract_terms(Texts(pa.array(column))) for column in (texts, answers)
        )
        self.answers = [
            answer if len(answer) else text[-CLOSING_TERMS:]
            for text, answer in zip(texts, answers)
        ]
        self.runs = _TermRunIndex(rules, texts, index.idf[index.queries.terms.values])

    def matches(self, texts: Texts) -> list[tuple]:
        terms = extract_terms(texts)
        passages = Passages(terms, self.index.vocabulary)
        results: dict[tuple[int, int], tuple] = {}
        for passage, query, cosine in self._candidates(passages):
            text = int(passages.text[passage])
            item = int(self.index.queries.text[query])
            if (text, item) in results:
                continue
            lcs_share, answer_found = self._evidence(terms, passages, passage, query)
            if lcs_share >= (
                self.rules.min_share_with_answer
                if answer_found
                else self.rules.min_share
            ):
                results[text, item] = (
                    text,
                    self.item_ids[item],
                    float(cosine),
                    lcs_share,
                    answer_found,
                )
        for (text, item), (text_offset, item_offset) in self.runs.find(terms).items():
            if (text, item) not in results:
                passage = passages.holding(text, text_offset)
                query = self.index.queries.holding(item, item_offset)
                cosine = self.index.cosine(passages, passage, query)
                results[text, item] = (
                    text,
                    self.item_ids[item],
                    cosine,
                    *self._evidence(terms, passages, passage, query),
                )
        return list(results.values())

    def _evidence(
        self, terms: Ragged, passages: Passages, passage: int, query: int
    ) -> tuple[float, bool]:
        """Return the item's LCS coverage in a window around the passage, and whether its answer appears there."""
        text = passages.text[passage]
        item = self.index.queries.text[query]
        item_terms = self.index.queries.terms[item]
        answer = self.answers[item]
        start = passages.start[passage] - self.index.queries.start[query]
        margin = PASSAGE_TERMS + len(item_terms) // 4
        window = slice(
            max(start - margin, 0), start + len(item_terms) + margin + len(answer)
        )
        lcs_share = compute_lcs_share(
            item_terms, self.index.idf[item_terms], passages.terms[text][window]
        )
        return lcs_share, answer.tobytes() in terms[text][window].tobytes()

    def _candidates(self, passages: Passages) -> Iterator[tuple[int, int, float]]:
        """Yield search hits with sufficient IDF-weighted term overlap, by descending cosine within each batch."""
        for hits in self.index.search(passages, self.rules.min_cosine):
            sort_order = np.argsort(-hits[2], kind="stable")
            for chunk in slice_by_size(np.ones(len(sort_order)), _CANDIDATE_BATCH_SIZE):
                passage, query, cosine = (column[sort_order[chunk]] for column in hits)
                query_terms = self.index.queries.rows(query)
                weights = self.index.idf[query_terms]
                present = (
                    query_terms[:, :, None] == passages.rows(passage)[:, None, :]
                ).any(axis=2)
                # Document passages overlap by 50%, so one of them covers at least 75% of an item passage.
                mask = (weights * present).sum(
                    axis=1
                ) >= 0.7 * self.rules.min_share_with_answer * weights.sum(axis=1)
                yield from zip(passage[mask], query[mask], cosine[mask])
