"""Cosine similarity self-joins over a corpus without an all-pairs comparison.

Documents are first deduplicated to one canonical document (``original``). Texts that differ only in
terms found in no other document, such as a recipient's name, also count as duplicates, because
those terms only rescale the shared part of the vector.

Each vector's terms are then sorted by ascending document frequency. From any shared term onward, the
remaining dot product is bounded by the product of the two suffix norms, so candidate pairs come only
from the rare terms at which that bound is still above a ``cutoff``. This is the prefix filter of
Bayardo, Ma and Srikant (2007) with L2 bounds. Even rare terms produce quadratically many candidates
as a corpus grows, so candidates are compared inside tasks, which emit only the similar pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, explode, expr, when

from tonemill.functions.numbers import round_for_comparison
from tonemill.operators.floods import top_k_pairs_within_components
from tonemill.operators.graph import (
    connected_components,
    drop_redundant_edges,
    with_components,
)
from tonemill.operators.neighbors import rank_neighbors
from tonemill.operators.sparse_blocks import similar_pairs_across_components
from tonemill.operators.tfidf import Corpus
from tonemill.plans.joins import fits_broadcast, lookup_join, salted_join
from tonemill.plans.limits import BLOCK_ROWS
from tonemill.plans.scratch import materialize, materialize_and_count
from tonemill.plans.sizing import compute_parallelism
from tonemill.plans.tiling import assign_blocks

# Extending the indexed prefix by this margin guarantees that a true match scores at least this much on
# indexed terms, which prunes the many pairs that share one rare term by chance.
_EVIDENCE = 0.05
# Documents this similar to a leader are searched as one near-duplicate cluster. Affects the plan, not the results.
_FLOOD_COSINE = 0.6
# Canonical pairs that expand to at most this many duplicate pairs are exploded in place, without a shuffle.
_PAIRS_IN_PLACE = 16


class SimilarityIndex:
    """Index of a corpus's TF-IDF vectors, excluding terms that occur in only one document."""

    def __init__(self, corpus: Corpus):
        shared_weights = corpus.weights().filter("df > 1")
        packed = shared_weights.groupBy("id").agg(
            expr(
                "sort_array(collect_list(struct(term_id, tf, weight, rest))) AS entries"
            ),
            expr("sum(weight * weight) AS square"),
        )
        digest = expr(
            "unhex(sha2(string(array(entries.term_id, entries.tf)), 256)) AS digest"
        )
        self._vectors = materialize(
            packed.select(
                "id",
                "entries.term_id",
                "entries.weight",
                "entries.rest",
                "square",
                digest,
            )
        )

        max_norm_doc = expr(
            "min_by(struct(id AS original, square AS own_cosine), struct(-round(square, 12), id)) AS best"
        )
        canonical_docs = self._vectors.groupBy("digest").agg(
            max_norm_doc, expr("count(*) AS n")
        )
        # Most documents have no duplicates; excluding them keeps the duplicate tables cheap to read and broadcast.
        self._copied = materialize(
            canonical_docs.filter("n > 1").select("digest", "best.*")
        )

    def similar_pairs(self, min_cosine: float) -> DataFrame:
        """Return all document pairs ``a < b`` whose ``cosine`` is at least ``min_cosine``."""
        duplicate_map = self._with_originals("inner")
        pairs = self._pairs_of_originals(duplicate_map, min_cosine)
        # Join duplicates in blocks to avoid skew: the pairs of a heavily duplicated text are written by many tasks.
        blocks = assign_blocks(duplicate_map, ["original"], "id").groupBy(
            "original", "block"
        )
        duplicate_blocks = materialize(
            blocks.agg(expr("collect_list(struct(id, scale)) AS copies"))
        )
        for side in "ab":
            pairs = lookup_join(
                pairs,
                duplicate_blocks.toDF(side, f"block_{side}", f"copies_{side}"),
                side,
                "left",
            )
            singleton = expr(f"array(struct({side} AS id, 1D AS scale))")
            pairs = pairs.withColumn(
                f"copies_{side}", coalesce(f"copies_{side}", singleton)
            )
        is_large = expr(f"bigint(size(copies_a)) * size(copies_b) > {_PAIRS_IN_PLACE}")
        large_pairs = pairs.filter(is_large).repartition(
            compute_parallelism(pairs.sparkSession), "a", "b", "block_a", "block_b"
        )
        return (
            large_pairs.union(pairs.filter(~is_large))
            .withColumn("x", explode("copies_a"))
            .withColumn("y", explode("copies_b"))
            .filter("a != b OR x.id < y.id")
            .selectExpr(
                "least(x.id, y.id) AS a",
                "greatest(x.id, y.id) AS b",
                "cosine * x.scale * y.scale AS cosine",
            )
            .filter(round_for_comparison("cosine") >= min_cosine)
        )

    def nearest(self, k: int, min_cosine: float) -> DataFrame:
        """Return each document's exact ``k`` nearest neighbors with a ``cosine`` of at least ``min_cosine``."""
        pairs = self._pairs_of_originals(self._copies, min_cosine, best=k + 1)
        directed_pairs = pairs.selectExpr(
            "*", "explode(array_distinct(array(a, b))) AS original"
        )
        matches = directed_pairs.selectExpr(
            "original", "if(original = a, b, a) AS other", "cosine"
        )
        return rank_neighbors(matches, self._copies, k, min_cosine)

    def linked_groups(self, min_cosine: float) -> DataFrame:
        """Return each document's ``id`` and connected ``component`` in the similarity graph at ``min_cosine``."""
        cutoff = _exact_cutoff(min_cosine)
        matches_canonical = (
            round_for_comparison(expr("own_cosine * scale")) >= min_cosine
        )
        nodes = self._copies.withColumn(
            "node", when(matches_canonical, col("original")).otherwise(col("id"))
        )
        vectors = self._vectors_without(nodes.filter("id != node"))
        clusters = self._floods(vectors, cutoff, min_cosine)
        # Extra edges within a near-duplicate cluster are redundant, as are most edges in any other large component.
        edges = drop_redundant_edges(
            similar_pairs_across_components(
                _with_components(vectors, clusters), cutoff, min_cosine
            )
        )
        return with_components(
            nodes, "node", edges if clusters is None else edges.union(clusters)
        ).select("id", "component")

    @cached_property
    def _copies(self) -> DataFrame:
        """Mapping from every document to its canonical document. One without duplicates maps to itself."""
        return self._with_originals("left")

    def _with_originals(self, how: str) -> DataFrame:
        """Map documents to their ``original``, ``own_cosine`` and ``scale``. An inner join drops unique documents.

        The cosine of two documents is that of their canonical documents times both scales, which are at most 1.
        If they share a canonical document, ``own_cosine`` is used as the canonical cosine.
        """
        joined = lookup_join(
            self._vectors.select("id", "digest", "square"), self._copied, "digest", how
        )
        return materialize(
            joined.selectExpr(
                "id",
                "if(own_cosine IS NULL, id, original) AS original",
                "coalesce(own_cosine, square) AS own_cosine",
                "least(sqrt(square / own_cosine), 1D) AS scale",
            )
        )

    def _vectors_without(self, documents: DataFrame) -> DataFrame:
        vectors = self._vectors.select("id", "term_id", "weight", "rest")
        return _join_by_id(vectors, documents.select("id"), "left_anti")

    def _floods(
        self, vectors: DataFrame, cutoff: float, min_cosine: float
    ) -> DataFrame | None:
        """Return the ``id`` and ``component`` of documents in near-duplicate clusters, or None if none are found.

        Each term with an oversized posting list gets a leader document. A document is compared only with the
        leader that gives it the highest partial dot product.
        """
        postings = vectors.selectExpr(
            "id", "inline(arrays_zip(term_id, weight, rest))"
        ).filter(f"rest >= {cutoff}D")
        leader_exprs = expr("min_by(id, xxhash64(id)) AS a"), expr(
            "min_by(weight, xxhash64(id)) AS leading"
        )
        term_stats = postings.groupBy("term_id").agg(
            expr("count(*) AS n"), *leader_exprs
        )
        hot_terms, n_hot_terms = materialize_and_count(
            term_stats.filter(f"n > {BLOCK_ROWS.of(postings)}")
        )
        if not n_hot_terms:
            return None
        with_leaders = (
            lookup_join(postings, hot_terms, "term_id")
            .filter("a != id")
            .withColumnRenamed("id", "b")
        )
        partial_scores = with_leaders.groupBy("a", "b").agg(
            expr("sum(weight * leading) AS seen")
        )
        # For near-duplicates, the unindexed suffix contributes roughly cutoff**2 to the cosine.
        candidates = partial_scores.filter(col("seen") >= (min_cosine - cutoff**2) / 2)
        leader_pairs = materialize(
            candidates.groupBy("b").agg(expr("max(struct(seen, a)).a AS a"))
        )
        edges, n_edges = materialize_and_count(self._verified(leader_pairs, min_cosine))
        return (
            connected_components(edges).withColumnRenamed("node", "id")
            if n_edges
            else None
        )

    def _pairs_of_originals(
        self, duplicate_map: DataFrame, min_cosine: float, best: int | None = None
    ) -> DataFrame:
        """Return similar pairs ``a <= b`` of canonical documents, including self-pairs for those with duplicates.

        If ``best`` is set, a pair within a near-duplicate cluster may be omitted when both of its documents
        have that many better matches.
        """
        cutoff = _exact_cutoff(min_cosine)
        vectors = self._vectors_without(duplicate_map.filter("id != original"))
        clusters = (
            self._floods(vectors, cutoff, max(min_cosine, _FLOOD_COSINE))
            if best
            else None
        )
        pairs = materialize(
            similar_pairs_across_components(
                _with_components(vectors, clusters), cutoff, min_cosine
            )
        )
        if clusters is not None:
            pairs = pairs.union(
                top_k_pairs_within_components(
                    materialize(lookup_join(vectors, clusters, "id")), best, min_cosine
                )
            )
        self_matches = self._copied.filter(
            round_for_comparison("own_cosine") >= min_cosine
        )
        return pairs.union(
            self_matches.selectExpr(
                "original AS a", "original AS b", "least(own_cosine, 1D)"
            )
        )

    def _with_vectors(self, pairs: DataFrame) -> DataFrame:
        """Join both vectors onto each pair, avoiding skew even if one document appears in most pairs."""
        doc_ids = pairs.selectExpr("explode(array(a, b)) AS id").distinct()
        vectors = materialize(
            lookup_join(
                self._vectors.select("id", "term_id", "weight"), doc_ids, "id", "semi"
            )
        )
        vectors_a, vectors_b = (
            vectors.toDF(side, f"terms_{side}", f"weights_{side}") for side in "ab"
        )
        if fits_broadcast(vectors):
            pairs = pairs.repartition(compute_parallelism(pairs.sparkSession), "a", "b")
            return pairs.join(broadcast(vectors_a), "a").join(broadcast(vectors_b), "b")
        return salted_join(
            salted_join(materialize(pairs), vectors_a, ["a"], "inner"),
            vectors_b,
            ["b"],
            "inner",
        )

    def _verified(self, pairs: DataFrame, min_cosine: float) -> DataFrame:
        cosines = self._with_vectors(pairs).mapInArrow(
            _compute_pair_cosines, "a bigint, b bigint, cosine double"
        )
        return cosines.filter(round_for_comparison("cosine") >= min_cosine)


def _exact_cutoff(min_cosine: float) -> float:
    if not _EVIDENCE <= min_cosine <= 1:
        raise ValueError(
            f"min_cosine must lie from {_EVIDENCE} to 1; below that nearly all pairs would qualify."
        )
    return min_cosine - _EVIDENCE


def _join_by_id(vectors: DataFrame, table: DataFrame, how: str) -> DataFrame:
    """Join a materialized ``table`` on ``id``. A shuffle join is materialized so that reads do not repeat it."""
    if fits_broadcast(table):
        return vectors.join(broadcast(table), "id", how)
    return materialize(vectors.join(table.hint("merge"), "id", how))


def _with_components(vectors: DataFrame, clusters: DataFrame | None) -> DataFrame:
    """Add each vector's ``component`` from ``clusters``, defaulting to its own ``id``."""
    if clusters is None:
        return vectors.withColumn("component", col("id"))
    return _join_by_id(vectors, clusters, "left").withColumn(
        "component", coalesce("component", "id")
    )


def _compute_pair_cosines(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute the dot product of each pair's sparse vectors by joining their entries within the batch."""

    def explode_entries(pairs: pa.RecordBatch, side: str) -> pa.Table:
        terms = pairs[f"terms_{side}"]
        return pa.table(
            {
                "pair": terms.value_parent_indices(),
                "term": terms.flatten(),
                side: pairs[f"weights_{side}"].flatten(),
            }
        )

    for pairs in batches:
        shared_terms = explode_entries(pairs, "a").join(
            explode_entries(pairs, "b"),
            ["pair", "term"],
            join_type="inner",
            use_threads=False,
        )
        dot_products = np.bincount(
            shared_terms["pair"].to_numpy(),
            shared_terms["a"].to_numpy() * shared_terms["b"].to_numpy(),
            len(pairs),
        )
        yield pa.record_batch(
            {"a": pairs["a"], "b": pairs["b"], "cosine": np.minimum(dot_products, 1.0)}
        )


def assign_campaigns(scored: DataFrame, groups: DataFrame) -> DataFrame:
    """Return each scored email's campaign id, size, folder count and mean spam score, based on ``linked_groups``."""
    joined = scored.join(groups.withColumnRenamed("id", "mail_id"), "mail_id", "left")
    members = materialize(
        joined.selectExpr(
            "mail_id", "folder_id", "score", "coalesce(component, mail_id) AS component"
        )
    )
    summary = members.groupBy("component").agg(
        expr("min(mail_id) AS campaign_id"),
        expr("count(*) AS n_mails"),
        expr("count(DISTINCT folder_id) AS n_folders"),
        expr("avg(score) AS mean_score"),
    )
    return lookup_join(
        members.select("mail_id", "component"), summary, "component"
    ).drop("component")
