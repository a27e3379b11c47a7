"""Near-duplicate document clustering with bottom-k MinHash.

An inverted index of sketch values generates candidate pairs. Union sketches prune the unlikely pairs, and the rest are
verified by the exact Jaccard similarity of their full shingle sets. Clusters are the connected components.

Three optimizations keep the work proportional to the corpus size without missing any edge:

- Documents with identical shingle sets are deduplicated before the search.
- Near duplicates share most of their sketch values, so they also share a rarer one. Only the rarer values are indexed
  (prefix filtering).
- Documents are first compared with the leaders of their posting lists, which connects a cluster of any size with a few
  pairs per member. After that, only members of *different* components that still share a posting list are screened, in
  blocks of bounded size.

The last step is quadratic in the number of documents that are highly similar but not near duplicates of each other.

Letters A to Z are lowercased. A null text, or one without words, has an empty shingle set and matches nothing. Long
texts are not truncated. Rows that share an id count as one document; if their texts differ, the one with the smallest
text hash is used. Rows with a null id match nothing.
"""

import math
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lead,
    min_by,
    monotonically_increasing_id,
    row_number,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.llm.bottom_k import SCREENED_SCHEMA, SKETCH_SCHEMA, SimilarityConfig
from tallyhouse.llm.corpus import select_id_and_text, sanitize_text
from tallyhouse.llm.link_groups import find_connected_components
from tallyhouse.llm.lookups import nest_document_columns, sparse_join, split_by_presence
from tallyhouse.llm.tasks import Workspace, map_partitions, map_texts, store
from tallyhouse.operators.joins import lookup_join, semi_join

# Number of candidates tried first for each document. The rest are tried only if they are still in another component.
FIRST_PARTNERS = 3
BLOCK_DOCUMENTS = 256


def find_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per id: ``doc_id``, ``n_shingles``, ``component_id`` (its cluster's smallest id) and ``kept``."""
    return _cluster_documents(documents, similarity).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row for the smallest id in each cluster, plus all rows with a null id. All columns are preserved."""
    duplicates = _cluster_documents(documents, similarity).where(
        "doc_id IS NOT NULL AND (NOT kept OR n_rows > 1)"
    )
    candidates, unmatched = split_by_presence(
        nest_document_columns(documents, version=_text_hash()), duplicates, "doc_id"
    )
    flagged = lookup_join(
        candidates, duplicates.select("doc_id", "kept"), ["doc_id"], "left"
    )
    retained = unmatched.select("document").union(
        flagged.where("kept IS NULL").select("document")
    )
    if not duplicates.where("kept").isEmpty():
        deduplicated = (
            flagged.where("kept")
            .groupBy("doc_id")
            .agg(min_by("document", "version").alias("document"))
        )
        retained = retained.union(deduplicated.select("document"))
    return retained.select("document.*")


def _text_hash() -> Column:
    return xxhash64(sanitize_text()).alias("version")


def _cluster_documents(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    with Workspace(documents.sparkSession) as workspace:
        texts = select_id_and_text(documents, _text_hash())
        sketches = map_texts(texts, similarity.sketch, SKETCH_SCHEMA)
        sketches = workspace.store(
            sketches.withColumn("row", monotonically_increasing_id())
        )

        canonical_version = F.min(
            struct("version", "row", "n_shingles", "digest")
        ).alias("chosen")
        by_id = sketches.groupBy("doc_id").agg(
            canonical_version, count("*").alias("n_rows")
        )
        is_searchable = expr("doc_id IS NOT NULL AND n_shingles > 0")
        by_id = by_id.select("doc_id", "n_rows", "chosen.*").withColumn(
            "digest", when(is_searchable, col("digest"))
        )
        originals = by_id.where(is_searchable).groupBy("digest")
        originals = workspace.store(
            originals.agg(
                F.min("doc_id").alias("original"), min_by("row", "doc_id").alias("row")
            )
        )
        excluded_rows = workspace.store(
            sketches.select("row").join(originals, "row", "left_anti")
        )

        search = _SimilarPairSearch(similarity, workspace, texts, sketches)
        components = search.groups(
            sparse_join(sketches, excluded_rows, ["row"], "left_anti")
        )

        members = lookup_join(by_id, originals.drop("row"), ["digest"], "left")
        members = lookup_join(
            members,
            components.withColumnRenamed("doc_id", "original"),
            ["original"],
            "left",
        )
        members = members.withColumn(
            "component_id", coalesce("component", "original", "doc_id")
        )
        is_representative = col("doc_id").eqNullSafe(col("component_id")).alias("kept")
        return store(
            members.select(
                "doc_id", "n_shingles", "component_id", is_representative, "n_rows"
            )
        )


class _SimilarPairSearch:
    """Finds near-duplicate pairs among documents with distinct shingle sets."""

    def __init__(
        self,
        similarity: SimilarityConfig,
        workspace: Workspace,
        texts: DataFrame,
        sketches: DataFrame,
    ):
        self.similarity = similarity
        self.work = workspace
        self.texts = texts
        self.sketched = sketches

    def groups(self, distinct_sketches: DataFrame) -> DataFrame:
        postings = self.work.store(self._inverted_lists(distinct_sketches))
        edges = self._links_among(self.work.store(self._pairs_with_leaders(postings)))
        components = find_connected_components(edges)
        for max_candidates in FIRST_PARTNERS, math.inf:
            postings = self.work.store(self._unsettled_lists(postings, components))
            screened = self.work.store(
                self._screen_across_groups(postings, max_candidates)
            )
            pairs = screened.select("a", "b").dropna()
            pending_values = screened.select("unfinished_value").dropna()
            if (
                not pairs.isEmpty()
                and not (new_edges := self._links_among(pairs)).isEmpty()
            ):
                edges = edges.union(new_edges)
                components = find_connected_components(edges)
            if pending_values.isEmpty():
                break
            postings = semi_join(postings, pending_values.toDF("value"), ["value"])
        return components

    def _inverted_lists(self, distinct_sketches: DataFrame) -> DataFrame:
        """Index each document by its rarer sketch values, with each value's frequency rank and the next rarer value.

        All sketches use the same ordering, from common to rare, so the rarest value that two near duplicates share
        comes after all their other shared values in both. Values that occur in only one sketch are not indexed.
        """
        min_overlap = self.similarity.least_shared_values(col("n_shingles")).alias(
            "least_shared"
        )
        sketch_values = distinct_sketches.select(
            "doc_id", min_overlap, explode("sketch").alias("value")
        )
        shared_values = self.work.store(
            sketch_values.groupBy("value").count().where("count > 1")
        )
        frequency_window = Window.partitionBy("doc_id").orderBy(desc("count"), "value")
        ranked = sketch_values.join(shared_values, "value").withColumns(
            {
                "depth": row_number().over(frequency_window),
                "rarer": coalesce(
                    lead("value").over(frequency_window), xxhash64("doc_id")
                ),
            }
        )
        return ranked.where("depth >= least_shared").select(
            "value", "doc_id", "depth", "rarer"
        )

    def _pairs_with_leaders(self, postings: DataFrame) -> DataFrame:
        """Pair each document with the most frequent leaders of its posting lists.

        A list's leader is its most typical member: the one with the most values more common than the list's own.
        """
        leaders = postings.groupBy("value").agg(
            F.max(struct("depth", "doc_id")).doc_id.alias("leader")
        )
        followers = lookup_join(
            postings.select("value", "doc_id"), leaders, ["value"]
        ).where("doc_id <> leader")
        overlaps = followers.groupBy("doc_id", "leader").count().where("count > 1")
        rank = row_number().over(
            Window.partitionBy("doc_id").orderBy(desc("count"), "leader")
        )
        top_pairs = overlaps.withColumn("rank", rank).where(
            col("rank") <= FIRST_PARTNERS
        )
        return top_pairs.selectExpr("leader AS a", "doc_id AS b")

    def _unsettled_lists(self, postings: DataFrame, components: DataFrame) -> DataFrame:
        """Return the posting lists that span multiple components, hash-partitioned into blocks.

        If a list needs more than one block, its largest component gets dedicated blocks, numbered after the mixed ones.
        """
        postings = postings.select("value", "doc_id", "rarer").join(
            components, "doc_id", "left"
        )
        postings = postings.withColumn("component", coalesce("component", "doc_id"))
        largest = when(
            F.sum("count") > BLOCK_DOCUMENTS, F.max(struct("count", "component"))
        )
        largest_size = zeroifnull(largest["count"])
        list_stats = postings.groupBy("value", "component").count().groupBy("value")
        list_stats = list_stats.agg(
            count("*").alias("n_groups"),
            largest.component.alias("largest"),
            ceil(largest_size / BLOCK_DOCUMENTS).alias("uniform_blocks"),
            ceil((F.sum("count") - largest_size) / BLOCK_DOCUMENTS).alias(
                "mixed_blocks"
            ),
        )
        block_expr = """if(component = largest, mixed_blocks + pmod(xxhash64(doc_id), uniform_blocks),
            pmod(xxhash64(doc_id), mixed_blocks))"""
        return lookup_join(
            postings, list_stats.where("n_groups > 1"), ["value"]
        ).withColumn("block", expr(block_expr))

    def _screen_across_groups(
        self, postings: DataFrame, max_candidates: float
    ) -> DataFrame:
        """Find cross-component candidate pairs by comparing each mixed block with itself and all later blocks.

        The largest component's dedicated blocks do not need to be compared with each other.
        """
        member = struct(
            "doc_id", "component", "rarer", "details.n_shingles", "details.parities"
        )
        members = postings.join(
            self._details(self.sketched, postings, "n_shingles", "parities"), "doc_id"
        )
        blocks = members.groupBy("value", "block", "mixed_blocks", "uniform_blocks")
        blocks = blocks.agg(collect_list(member).alias("members"))
        mixed_blocks = blocks.where("block < mixed_blocks")

        high_expr = (
            "explode(sequence(block + 1, mixed_blocks + uniform_blocks - 1)) AS high"
        )
        low_expr = "explode(sequence(0, least(block, mixed_blocks) - 1)) AS low"
        non_final_blocks = mixed_blocks.where(
            "block + 1 < mixed_blocks + uniform_blocks"
        )
        left = non_final_blocks.selectExpr(
            "value", "block AS low", high_expr, "members AS ours"
        )
        right = blocks.where("block > 0").selectExpr(
            "value", low_expr, "block AS high", "members AS theirs"
        )
        block_pairs = left.join(right.hint("merge"), ["value", "low", "high"]).select(
            "value", "ours", "theirs"
        )
        block_pairs = block_pairs.union(
            mixed_blocks.select("value", "members", "members")
        )
        return map_partitions(
            block_pairs,
            partial(self.similarity.screen, max_candidates),
            SCREENED_SCHEMA,
        ).distinct()

    def _links_among(self, pairs: DataFrame) -> DataFrame:
        with Workspace(pairs.sparkSession) as workspace:

            def join_details(
                pairs: DataFrame, source_df: DataFrame, *columns: str
            ) -> DataFrame:
                details = workspace.store(
                    self._details(
                        source_df,
                        pairs.selectExpr("stack(2, a, b) AS doc_id"),
                        *columns,
                    )
                )
                for side in "a", "b":
                    pairs = lookup_join(pairs, details.toDF(side, f"of_{side}"), [side])
                return pairs

            sketch_pairs = join_details(pairs, self.sketched, "sketch", "n_shingles")
            candidates = sketch_pairs.where(
                self.similarity.estimate_passes(col("of_a"), col("of_b"))
            )
            text_pairs = join_details(
                workspace.store(candidates.select("a", "b")), self.texts, "text"
            )
            text_pairs = text_pairs.selectExpr(
                "a", "b", "of_a.text", "of_b.text AS other_text"
            )
            return self.work.store(
                map_partitions(text_pairs, self.similarity.verify, "a long, b long")
            )

    @staticmethod
    def _details(source_df: DataFrame, doc_ids: DataFrame, *columns: str) -> DataFrame:
        """Return ``columns`` as a ``details`` struct, with one row for each requested ``doc_id``.

        A Bloom filter drops most other rows before the shuffle.
        """
        candidates, _ = split_by_presence(source_df, doc_ids, "doc_id")
        return candidates.groupBy("doc_id").agg(
            min_by(struct(*columns), "version").alias("details")
        )
