"""Perplexity scoring with an interpolated modified Kneser-Ney model trained on trusted text (Chen and Goodman, 1998).

A full n-gram probability table is many times the size of the text, so it is never materialized. Training stores only
the trusted tokens and the statistics aggregated across shards: the discounts, the unigram probabilities and the totals
of the most frequent contexts. Scoring co-partitions the n-grams of the trusted text and of the documents into shards,
which count the former and look up the latter. It runs in several passes, with only one pass's n-grams on disk at a
time. The most frequent (hot) words are looked up in a broadcast table, and the remaining (cold) words through a join,
pre-filtered by a Bloom filter. No n-gram is pruned, and the result does not depend on the number of passes or shards.

Trusted text usually comes from the corpus itself, and a text seen in training scores as hundreds of times more likely
than an equally good unseen one. To avoid this leakage, texts are assigned to folds by hash, and each fold is scored by
a model trained on the other folds. All models are estimated by the same jobs and share one table, with keys salted by
fold.

Tokens are the words of a text, ASCII-lowercased, plus one end-of-text token. A null text is treated as empty. A text
without words gets a perplexity, but is excluded from the quantiles and is not kept. Documents with a null language
form their own group. Thresholds are inclusive. Long texts are not truncated. Every input row produces a result,
including duplicate rows and rows with a null id. A model with no training text gives a perplexity of 1.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    ceil,
    col,
    explode,
    floor,
    least,
    lit,
    log10,
    log2,
    percentile,
    posexplode,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from tallyhouse.llm.corpus import select_id_and_text, sanitize_text
from tallyhouse.llm.lookups import HotKeys, KeyFilter, split_by_presence
from tallyhouse.llm.ngram_shards import (
    PARTIAL_SCORE_SCHEMA,
    BLOCK_SCHEMA,
    FIRST_WORD,
    START,
    UNKNOWN,
    Pass,
    Shard,
    Sharding,
    serialize_partial_scores,
    map_partial_scores,
    hash_ngrams,
    encode_words,
)
from tallyhouse.llm.ragged import Ragged, splitmix64
from tallyhouse.llm.tasks import (
    SUB_BATCH_BYTES,
    Columns,
    Workspace,
    map_partitions,
    coalesce_batches,
    store,
    split_text_batches,
)
from tallyhouse.llm.text import TEXT_END, Texts
from tallyhouse.operators.joins import lookup_join, union_all

# Discounts for counts of 1, 2 and 3+, used when there is too little text to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
MAX_HOT_NGRAMS = 2_000_000
# Upper bounds on the average number of training tokens and of document tokens per shard.
SHARD_TOKENS, _ASKED_TOKENS = 2**18, 2**20
# More passes use less disk space but take longer.
TRAINING_PASSES, SCORING_PASSES = 2, 8
# Quantile resolution in log10 space, about 0.2% of a perplexity.
_QUANTILE_STEP = 1e-3
# Partial score kinds: a sum of logs, the mass of a pending token, or additional mass from its longer contexts.
_LOG_SUM, _MASS, _MORE_MASS = range(3)


@dataclass(frozen=True)
class SmoothingParams:
    """Global parameters that a shard needs in addition to its local counts. All arrays are indexed by fold first."""

    order: int
    # Indexed by n-gram length and count (0 to 3+).
    discounts: np.ndarray
    # The probability of an unknown word after an unknown context.
    unknown: np.ndarray
    # The total count and the discount sum, each indexed by the code of a frequent pivot.
    frequent_contexts: np.ndarray


@dataclass(frozen=True)
class NgramModel:
    smoothing: SmoothingParams
    sharding: Sharding
    # One row per fold and word: its ``key``, its ``adjusted`` count and its ``weight``, which is its probability minus
    # that of an unknown word.
    words: DataFrame
    # The token blocks used to count higher-order n-grams, and the hashes of the words that have short codes.
    trusted: DataFrame
    vocabulary: pd.Index


def select_trusted_texts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the distinct texts of all documents with a ``quality`` label of 1."""
    trusted_ids = labels.where("quality = 1").select("doc_id")
    # Pre-filter so that the exact join does not shuffle most of the other documents.
    candidates, _ = split_by_presence(
        select_id_and_text(documents), trusted_ids, "doc_id"
    )
    return candidates.join(trusted_ids, "doc_id", "left_semi").select("text").distinct()


def train_ngram_model(
    trusted: DataFrame,
    order: int = 3,
    folds: int = 2,
    passes: int = TRAINING_PASSES,
    shard_tokens: int = SHARD_TOKENS,
) -> NgramModel:
    """Train the model on the entire ``text`` column, without sampling.

    With one fold, a single model is trained on all rows. Use this when the trusted text comes from outside the corpus.
    """
    blocks, sharding, vocabulary = _prepare_training_blocks(
        trusted, order, folds, shard_tokens
    )
    with Workspace(trusted.sparkSession) as workspace:
        stats = union_all(
            [
                workspace.store(
                    _compute_shard_statistics(blocks, order, sharding, pass_)
                )
                for pass_ in Pass.all_of(passes)
            ]
        )
        words = workspace.store(
            stats.where("length = 1")
            .groupBy("fold", "key")
            .agg(F.sum("n").alias("adjusted"))
        )
        counts = words.withColumns(
            {"length": lit(1), "key": lit(sharding.frequent), "n": lit(1)}
        )
        smoothing, totals = _estimate_smoothing(
            counts.unionByName(stats.where("length > 1")), order, sharding
        )

        d1, d2, d3_plus = map(_lookup_by_fold, smoothing.discounts[:, 1, 1:].T)
        count = col("adjusted")
        weight = (
            count - when(count == 1, d1).when(count == 2, d2).otherwise(d3_plus)
        ) / _lookup_by_fold(totals)
        words = store(words.select("key", "adjusted", weight.alias("weight")))
        return NgramModel(smoothing, sharding, words, blocks, vocabulary)


def score_perplexity(
    documents: DataFrame,
    model: NgramModel,
    max_hot_ngrams: int = MAX_HOT_NGRAMS,
    passes: int = SCORING_PASSES,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``lang``, ``n_tokens`` and ``perplexity``."""
    spark = documents.sparkSession
    smoothing = model.smoothing
    sharding = model.sharding
    hot_words, cold_words = HotKeys.split_off(
        model.words, floor(log2("adjusted")) + 1, max_hot_ngrams
    )
    lookups = spark.sparkContext.broadcast((hot_words, KeyFilter.of(cold_words)))

    def score_pass(blocks: DataFrame, shards: Sharding, pass_: Pass) -> DataFrame:
        def score_shard(shard: Shard) -> Iterator[Columns]:
            return serialize_partial_scores(
                _compute_partial_scores(shard, smoothing, shards, *lookups.value),
                shards.tasks(pass_),
            )

        serialized_scores = shards.map(
            model.trusted, blocks, pass_, score_shard, PARTIAL_SCORE_SCHEMA
        )
        schema = "text long, log_sum double, key long, tokens long, mass double"
        return map_partial_scores(
            serialized_scores, shards.tasks(pass_), _aggregate_partial_scores, schema
        )

    def may_be_known(codes: np.ndarray, fold: np.ndarray) -> np.ndarray:
        (hot_lookup, cold_filter), keys = lookups.value, _word_keys(
            codes, fold, sharding.folds
        )
        return (hot_lookup.find(keys) >= 0) | cold_filter.may_hold(keys)

    with Workspace(spark) as workspace:
        blocks = _store_blocks(
            select_id_and_text(documents, "lang"),
            sharding,
            model.vocabulary,
            workspace,
            may_be_known,
        )
        min_shards = math.ceil(
            (blocks.select(explode("n_tokens")).agg(F.sum("col")).first()[0] or 0)
            / _ASKED_TOKENS
        )
        shards = replace(
            sharding,
            shards_per_fold=max(sharding.shards_per_fold, min_shards // sharding.folds),
        )
        partial_scores = union_all(
            [
                workspace.store(score_pass(blocks, shards, pass_))
                for pass_ in Pass.all_of(passes)
            ]
        )

        resolved = partial_scores.where("key IS NULL").select("text", "log_sum")
        cold_scores = partial_scores.where("key IS NOT NULL").join(
            cold_words, "key", "left"
        )
        cold_scores = cold_scores.selectExpr(
            "text", "tokens * log10(mass + coalesce(weight, 0)) AS log_sum"
        )
        log_sums = (
            resolved.union(cold_scores)
            .groupBy("text")
            .agg(F.sum("log_sum").alias("log_sum"))
        )
        scored = blocks.select(
            "first_text", posexplode(arrays_zip("doc_id", "lang", "n_tokens"))
        )
        scored = scored.selectExpr("first_text + pos AS text", "col.*").join(
            log_sums, "text"
        )
        return store(
            scored.selectExpr(
                "doc_id",
                "lang",
                "n_tokens",
                "pow(10, -log_sum / n_tokens) AS perplexity",
            )
        )


def threshold_by_language(scored: DataFrame, keep_quantile: float = 0.9) -> DataFrame:
    """Add the per-language threshold ``max_perplexity``, the resulting ``kept`` flag and a ``bucket`` to each document.

    The buckets ``head``, ``middle`` and ``tail`` are per-language tertiles. Quantiles are computed over all documents
    by merging per-task histograms, so no language has to be collected into a single task.
    """
    step = when(col("n_tokens") > 1, ceil(log10("perplexity") / _QUANTILE_STEP))
    binned = scored.select(
        "doc_id", "lang", "n_tokens", "perplexity", step.alias("step")
    )
    cutoffs = store(
        binned.groupBy("lang").agg(
            percentile("step", [1 / 3, 2 / 3, keep_quantile]).alias("cuts")
        )
    )
    return lookup_join(binned, cutoffs, ["lang"]).selectExpr(
        *binned.drop("step").columns,
        f"pow(10, floor(cuts[2]) * {_QUANTILE_STEP}) AS max_perplexity",
        "CASE WHEN step <= cuts[0] THEN 'head' WHEN step <= cuts[1] THEN 'middle' ELSE 'tail' END AS bucket",
        "(step <= cuts[2]) IS TRUE AS kept",
    )


def estimate_discounts(ngrams_by_count: Mapping[int, int]) -> tuple[float, ...]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the numbers of n-grams with counts 1 to 4."""
    if not all(ngrams_by_count.get(count) for count in (1, 2, 3, 4)):
        return FALLBACK_DISCOUNTS
    n = ngrams_by_count
    scale = n[1] / (n[1] + 2 * n[2])
    discounts = tuple(
        count - (count + 1) * scale * n[count + 1] / n[count] for count in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def _tokenize(texts: Texts) -> Ragged:
    return texts.lower_ascii().word_hashes().padded(TEXT_END, after=1)


def _assign_folds(tokens: Ragged, folds: int) -> np.ndarray:
    """Assign folds by token hash, so texts with the same tokens share a fold regardless of case and whitespace."""
    return tokens.total(tokens.values.view(np.int64)) % folds


def _word_keys(codes: np.ndarray, fold: np.ndarray | int, folds: int) -> np.ndarray:
    salts = splitmix64(splitmix64(np.arange(folds, dtype=np.uint64)))
    return (splitmix64(codes) ^ salts[fold]).view(np.int64)


def _lookup_by_fold(values: np.ndarray) -> Column:
    return array(*map(lit, values.tolist()))[col("fold")]


def _prepare_training_blocks(
    trusted: DataFrame, order: int, folds: int, shard_tokens: int
) -> tuple[DataFrame, Sharding, pd.Index]:
    """Return the stored token blocks, along with the sharding and vocabulary derived from their word counts."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in coalesce_batches(batches, 8 * SUB_BATCH_BYTES):
            hashes = np.concatenate(
                [_tokenize(texts).values for _, texts in split_text_batches([batch])]
            )
            yield np.unique(hashes.view(np.int64), return_counts=True)

    spark = trusted.sparkSession
    train_fraction = max(folds - 1, 1) / folds
    with Workspace(spark) as workspace:
        texts = workspace.store(trusted.select(sanitize_text().alias("text")))
        counts = map_partitions(texts, count_words, "key long, weight long")
        counts = workspace.store(
            counts.repartition("key")
            .groupBy("key")
            .agg(F.sum("weight").alias("weight"))
        )
        hot_words, _ = HotKeys.split_off(counts, floor(log2("weight")), MAX_HOT_NGRAMS)
        n_tokens = counts.agg(F.sum("weight")).first()[0] or 0
        n_shards = max(
            math.ceil(train_fraction * n_tokens / shard_tokens),
            spark.sparkContext.defaultParallelism,
        )
        n_frequent = FIRST_WORD + int(
            np.sum(train_fraction * hot_words.weights > 2 * shard_tokens)
        )
        sharding = Sharding(max(order, 2), folds, n_shards, n_frequent)
        return (
            _store_blocks(texts, sharding, hot_words.keys, Workspace(spark)),
            sharding,
            hot_words.keys,
        )


def _store_blocks(
    df: DataFrame,
    sharding: Sharding,
    vocabulary: pd.Index,
    workspace: Workspace,
    may_be_known: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None,
) -> DataFrame:
    """Number the rows and store their ``text`` as blocks of word codes, with an array for each other column.

    Out-of-vocabulary words are encoded as ``UNKNOWN`` if ``may_be_known`` rules them out for their fold.
    """
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vocabulary)
    schema = StructType.fromDDL(BLOCK_SCHEMA)
    passthrough_schema = df.drop("text").schema
    for field in passthrough_schema:
        schema.add(field.name, ArrayType(field.dataType))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        first_text_id = TaskContext.get().partitionId() << 32
        for batch, texts in split_text_batches(batches):
            tokens = _tokenize(texts)
            fold = _assign_folds(tokens, sharding.folds)
            codes = encode_words(tokens.values, broadcast_vocab.value)
            if may_be_known:
                oov_idx = np.flatnonzero(
                    codes >= FIRST_WORD + len(broadcast_vocab.value)
                )
                codes[
                    oov_idx[~may_be_known(codes[oov_idx], fold[tokens.owners[oov_idx]])]
                ] = UNKNOWN
            arrays = (
                pa.ListArray.from_arrays([0, len(texts)], batch[name])
                for name in passthrough_schema.names
            )
            yield *sharding.block(
                first_text_id, fold, tokens.with_values(codes)
            ), *arrays
            first_text_id += len(texts)

    try:
        return workspace.store(map_partitions(df, encode, schema))
    finally:
        broadcast_vocab.destroy()


def _deduplicate_ngrams(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams and the inverse indices that map each input n-gram to them."""
    inverse, keys = pd.factorize(hash_ngrams(ngrams))
    unique_idx = np.empty(len(keys), np.int64)
    unique_idx[inverse] = np.arange(len(inverse))
    return ngrams.take(unique_idx, axis=1), inverse


def _iter_adjusted_counts(
    batches: Iterable[np.ndarray], order: int, shortest: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the distinct n-grams and their adjusted counts for each length from ``order`` down to ``shortest``.

    Lower orders use continuation counts, i.e. the number of distinct preceding words. N-grams at the start of a text
    keep their raw counts, since nothing precedes them.
    """
    ngrams = np.zeros((order, 0), np.uint64)
    raw_counts = np.zeros(0)
    for batch in batches:
        ngrams, inverse = _deduplicate_ngrams(np.hstack([ngrams, batch[-order:]]))
        raw_counts = np.bincount(
            inverse, np.append(raw_counts, np.ones(batch.shape[1]))
        )
    adjusted = raw_counts
    for length in range(order, shortest - 1, -1):
        if length < order:
            ngrams, inverse = _deduplicate_ngrams(ngrams[1:])
            raw_counts = np.bincount(inverse, raw_counts)
            adjusted = np.where(ngrams[0] == START, raw_counts, np.bincount(inverse))
        yield ngrams, adjusted.astype(np.int64)


def _compute_shard_statistics(
    blocks: DataFrame, order: int, sharding: Sharding, pass_: Pass
) -> DataFrame:
    """Aggregate the n-gram count statistics for one pass.

    For a ``length`` of 1, ``n`` is this pass's contribution to the adjusted count of the word with that ``key``.
    Otherwise it is the number of n-grams with that ``adjusted`` count. Bigrams with a frequent pivot are keyed by the
    pivot's code, and all other n-grams by the first non-frequent code.
    """
    other_code = sharding.frequent

    def summarize(shard: Shard) -> Iterator[Columns]:
        for ngrams, counts in _iter_adjusted_counts(shard.learned, order, shortest=1):
            if len(ngrams) == 1:
                key = _word_keys(ngrams[0], shard.fold, sharding.folds)
                adjusted = np.zeros_like(counts)
                n = counts
            else:
                context = (
                    np.minimum(ngrams[0], other_code).view(np.int64)
                    if len(ngrams) == 2
                    else other_code
                )
                packed_keys, n = np.unique(
                    counts * (other_code + 1) + context, return_counts=True
                )
                adjusted, key = np.divmod(packed_keys, other_code + 1)
            yield np.full(len(n), shard.fold), np.full(
                len(n), len(ngrams)
            ), key, adjusted, n

    stats = sharding.map(
        blocks,
        None,
        pass_,
        summarize,
        "fold int, length int, key long, adjusted long, n long",
    )
    return (
        stats.repartition("key", "adjusted")
        .groupBy("fold", "length", "key", "adjusted")
        .agg(F.sum("n").alias("n"))
    )


def _estimate_smoothing(
    counts: DataFrame, order: int, sharding: Sharding
) -> tuple[SmoothingParams, np.ndarray]:
    """Return the smoothing parameters and per-fold unigram totals, given the n-gram count ``n`` per adjusted count."""
    folds = sharding.folds
    n_frequent = sharding.frequent
    histogram = counts.groupBy("fold", "length", "key", least("adjusted", lit(5)))
    histogram = histogram.agg(F.sum("n"), F.sum(col("n") * col("adjusted"))).toArrow()
    fold, length, context, count, n, total = (
        column.to_numpy() for column in histogram.columns
    )

    ngrams_by_count = np.zeros((folds, order + 1, 6), np.int64)
    np.add.at(ngrams_by_count, (fold, length, count), n)
    discounts = np.apply_along_axis(
        lambda row: (0, *estimate_discounts(dict(enumerate(row)))), 2, ngrams_by_count
    )
    bin_stats = np.column_stack(
        [total, n * discounts[fold, length, np.minimum(count, 3)], n]
    )

    context_stats = np.zeros((folds, n_frequent + 1, 2))
    np.add.at(context_stats, (fold, context), bin_stats[:, :2])
    context_stats[context_stats == 0] = 1

    # Unigrams back off to a uniform distribution over the known words plus the unknown word.
    unigram_stats = np.zeros((folds, 3))
    np.add.at(unigram_stats, fold[length == 1], bin_stats[length == 1])
    unigram_stats[unigram_stats[:, 2] == 0, :2] = 1
    totals, discount_sums, vocab_sizes = unigram_stats.T
    return (
        SmoothingParams(
            order,
            discounts,
            discount_sums / totals / (vocab_sizes + 1),
            context_stats.transpose(0, 2, 1),
        ),
        totals,
    )


class _NgramLevel:
    """Lookup table of discounted counts for a shard's n-grams of one length."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, discounts: np.ndarray):
        discount = discounts[len(ngrams)][np.minimum(counts, 3)]
        context_idx, contexts = pd.factorize(hash_ngrams(ngrams[:-1]))
        self.length = len(ngrams)
        self._ngrams = pd.Index(hash_ngrams(ngrams))
        self._contexts = pd.Index(contexts)
        self._own = np.append(counts - discount, 0)
        self._total = np.append(np.bincount(context_idx, counts), 1.0)
        self._reserved = np.append(np.bincount(context_idx, discount), 1.0)

    def look_up(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each suffix's discounted count (0 if unseen) and context total and discount sum (both 1 if unseen)."""
        ngram_idx = self._ngrams.get_indexer(hash_ngrams(words[-self.length :]))
        context_idx = self._contexts.get_indexer(hash_ngrams(words[-self.length : -1]))
        return (
            self._own[ngram_idx],
            self._total[context_idx],
            self._reserved[context_idx],
        )


def _compute_partial_scores(
    shard: Shard,
    smoothing: SmoothingParams,
    sharding: Sharding,
    hot_words: HotKeys,
    cold_filter: KeyFilter,
) -> Iterator[np.ndarray]:
    """Yield the shard's partial log probabilities per text, in the layout that ``_aggregate_partial_scores`` expects.

    A token's probability is the product of its contexts' back-off factors, times a *mass* summed over its known
    suffixes. Logs are summed per text. A token remains pending if part of its mass is not available locally: either
    it is in the other shard of a frequent pivot, or it belongs to a cold word that is not in the broadcast table.
    """
    counts = _iter_adjusted_counts(shard.learned, smoothing.order, shortest=2)
    levels = [_NgramLevel(*level, smoothing.discounts[shard.fold]) for level in counts][
        ::-1
    ]
    for words, text_ids in shard.asked:
        size = len(text_ids)
        is_split = words[-2] < sharding.frequent
        factor = np.ones(size)
        mass = np.zeros(size)
        is_pending = np.zeros(size, bool)
        for level in levels:
            discounted_count, total, discount_sum = level.look_up(words)
            if level.length == 2:
                total[is_split], discount_sum[is_split] = smoothing.frequent_contexts[
                    shard.fold
                ][:, words[-2][is_split]]
            else:
                is_pending |= is_split & (discounted_count > 0)
            if shard.by_context == (level.length == 2):
                discounted_count[is_split] = 0
            mass += discounted_count / (discount_sum * factor)
            factor *= discount_sum / total

        keys = _word_keys(words[-1], shard.fold, sharding.folds)
        is_cold = np.zeros(size, bool)
        if not shard.by_context:
            hot_idx = hot_words.find(keys)
            mass += hot_words.weights[hot_idx] + smoothing.unknown[shard.fold]
            is_cold[hot_idx < 0] = cold_filter.may_hold(keys[hot_idx < 0])
            is_pending |= is_cold
            if smoothing.order > 2:
                factor[is_split] = 1
            factor *= np.where(is_pending, 1, mass)

        starts = np.flatnonzero(np.append(True, text_ids[1:] != text_ids[:-1]))
        log_sums = np.add.reduceat(np.log10(factor), starts)
        zeros = np.zeros_like(starts)
        yield _stack_as_int64(
            text_ids[starts], zeros + _LOG_SUM, log_sums, zeros, zeros
        )
        pending = np.flatnonzero(is_pending)
        kinds = np.full(len(pending), _MORE_MASS if shard.by_context else _MASS)
        yield _stack_as_int64(
            text_ids[pending],
            kinds,
            mass[pending],
            hash_ngrams(words[:, pending]),
            keys[pending] * is_cold[pending],
        )


def _stack_as_int64(*rows: np.ndarray) -> np.ndarray:
    return np.vstack([row.view(np.int64) for row in rows])


def _aggregate_partial_scores(
    texts: np.ndarray,
    kinds: np.ndarray,
    values: np.ndarray,
    ngrams: np.ndarray,
    keys: np.ndarray,
) -> Iterator[Columns]:
    """Yield each text's ``log_sum``, and the ``tokens`` whose ``mass`` still needs the weight of a cold ``key``."""
    values = values.view(np.float64)
    is_log_sum = kinds == _LOG_SUM
    pending = np.flatnonzero(kinds != _LOG_SUM)
    pairs, inverse = _deduplicate_ngrams(
        np.vstack([ngrams[pending], texts[pending]]).view(np.uint64)
    )
    text_ids = pairs[1].view(np.int64)
    n_tokens = np.bincount(inverse, kinds[pending] == _MASS).astype(np.int64)
    mass = np.bincount(inverse, values[pending]) / n_tokens
    key = np.zeros_like(text_ids)
    np.bitwise_or.at(key, inverse, keys[pending])
    is_cold = key != 0
    yield text_ids[is_cold], pa.nulls(is_cold.sum()), key[is_cold], n_tokens[
        is_cold
    ], mass[is_cold]

    inverse, unique_text_ids = pd.factorize(
        np.append(texts[is_log_sum], text_ids[~is_cold])
    )
    log_sums = np.bincount(
        inverse, np.append(values[is_log_sum], (n_tokens * np.log10(mass))[~is_cold])
    )
    yield unique_text_ids, log_sums, *[pa.nulls(len(unique_text_ids))] * 3
