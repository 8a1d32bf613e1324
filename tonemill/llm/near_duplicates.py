"""Near-duplicate detection using an inverted index join on MinHash signature coordinates.

1. Texts with identical shingle sets are deduplicated into a single *node*.
2. Each node is indexed under every (coordinate, value) of its signature. Prefix filtering skips its longest
   posting lists; two nodes with enough collisions still share one of the remaining lists, their *prefixes*.
3. Nodes are partitioned into size-bounded *blocks*, with similar nodes co-located. For a *block pair* that
   shares a prefix list, a task counts collisions, verifies candidates against the full shingle sets and
   emits a spanning forest. Candidate pairs are never materialized as a table.
4. The first pass joins each block only with itself and the first block of each of its posting lists, which
   connects large clusters of near-duplicates at linear cost. A second, exact pass resolves the posting
   lists that still span multiple components.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, collect_list, count, expr, mode
from pyspark.sql.types import StructType

from tonemill.llm.arrays import slices_by_weight
from tonemill.llm.frames import (
    doc_key,
    materialize_results,
    temp_column_name,
    join_doc_results,
)
from tonemill.llm.minhash import SKETCH_SCHEMA, InvertedIndexJoin, MinHash
from tonemill.llm.texts import BATCH_BYTES, make_text_udf
from tonemill.operators.graph import connected_components
from tonemill.plans.grouped import GroupBatch, map_groups
from tonemill.plans.joins import lookup_join, salted_join
from tonemill.plans.limits import BLOCK_ROWS
from tonemill.plans.scratch import (
    materialize,
    materialize_and_count,
    materialize_with_row_ids,
)

# When sizing blocks, a text with more shingles than this counts as multiple rows.
_SHINGLES_PER_ROW = 400
# Number of coordinates the candidate pre-filter checks beyond the maximum mismatches allowed for a pair.
_SCREEN_MARGIN = 24


def near_duplicate_components(
    docs: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every input row.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true when it equals
    ``doc_id``. Rows with no words or a null id are never linked and always kept. Duplicate rows get the same
    result. Other columns are ignored, and empty input produces empty output.
    """
    return _compute_components(docs, minhash).select(
        col("doc.id").alias("doc_id"), "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows kept by ``near_duplicate_components`` with all columns, deduplicated by id and text."""

    def find_dropped_or_repeated() -> DataFrame:
        by_doc = _compute_components(docs, minhash).groupBy("doc")
        return (
            by_doc.agg(expr("any(kept) AS kept"), expr("count(*) AS n"))
            .filter("NOT kept OR n > 1")
            .drop("n")
        )

    duplicates = materialize_results(docs, find_dropped_or_repeated)
    kept_col = temp_column_name()
    flagged = join_doc_results(docs, duplicates, lambda result: {kept_col: result.kept})
    deduplicated = flagged.filter(col(kept_col).isNull())
    if not duplicates.filter("kept").isEmpty():
        deduplicated = deduplicated.union(
            flagged.filter(kept_col).dropDuplicates(["doc_id", "text"])
        )
    return deduplicated.drop(kept_col)


def _compute_components(docs: DataFrame, minhash: MinHash) -> DataFrame:
    sketch = make_text_udf(minhash.sketch, SKETCH_SCHEMA)("text").alias("sketch")
    sketches = materialize_with_row_ids(
        docs.select(doc_key(), sketch).select("doc", "sketch.*"), "row"
    )
    rows = sketches.withColumn(
        "digest", expr("if(n_shingles > 0 AND doc.id IS NOT NULL, digest, NULL)")
    )
    exact_duplicates = (
        rows.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            expr("min_by(row, doc.id) AS node"),
            expr("min(doc.id) AS first_copy"),
            expr("count(*) AS n"),
        )
        .filter("n > 1")
    )
    rows = lookup_join(rows, exact_duplicates.drop("n"), "digest", "left").withColumn(
        "node", coalesce("node", "row")
    )

    labels = connected_components(
        _find_verified_links(
            docs, rows.filter("digest IS NOT NULL AND node = row"), minhash
        )
    )
    linked = materialize(
        lookup_join(sketches.selectExpr("row AS node", "doc.id"), labels, "node")
    )
    min_ids = linked.groupBy("component").agg(F.min("id").alias("first_linked"))
    component_ids = lookup_join(linked, min_ids, "component").select(
        "node", "first_linked"
    )
    return (
        lookup_join(
            rows.select("doc", "n_shingles", "node", "first_copy"),
            component_ids,
            "node",
            "left",
        )
        .selectExpr(
            "doc",
            "n_shingles",
            "coalesce(first_linked, first_copy, doc.id) AS component_id",
        )
        .withColumn("kept", expr("doc.id <=> component_id"))
    )


def _find_verified_links(
    docs: DataFrame, nodes: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return verified links (``a``, ``b``) that yield the same connected components as the full set of links."""
    members = materialize(
        _compute_prefixes(_filter_candidate_nodes(nodes, minhash), minhash)
    )
    texts = join_doc_results(
        docs.select("doc_id", "text"),
        members.select("doc", "node"),
        lambda m: {"node": m.node},
    )
    texts = materialize(
        texts.filter("node IS NOT NULL")
        .selectExpr("node", "make_valid_utf8(text) AS text")
        .distinct()
    )

    blocked = _assign_blocks(
        members.selectExpr("node", "weight", "prefix", "anchor AS family")
    )
    list_blocks = materialize(
        blocked.selectExpr("explode(prefix) AS list", "block").distinct()
    )
    lists = (
        list_blocks.groupBy("list")
        .agg(F.min("block").alias("first"), count("*").alias("blocks"))
        .filter("blocks > 1")
    )
    lists, n_unresolved = materialize_and_count(lists, "blocks > 2")
    block_pairs = (
        lookup_join(list_blocks, lists, "list")
        .select("first", "block")
        .union(blocked.select("block", "block"))
    )
    links = _links_in_tiles(
        texts, blocked, block_pairs.toDF("low", "high").distinct(), minhash
    )
    if not n_unresolved:
        return links

    reblocked = _assign_blocks(
        _filter_unresolved_members(
            members, lists.filter("blocks > 2"), connected_components(links)
        )
    )
    return links.union(
        _links_in_tiles(texts, reblocked, _remaining_block_pairs(reblocked), minhash)
    )


def _build_postings(nodes: DataFrame, coordinates: int) -> DataFrame:
    exploded = nodes.selectExpr(
        "node", f"posexplode(slice(signature, 1, {coordinates})) AS (coordinate, value)"
    )
    return exploded.selectExpr("node", "xxhash64(coordinate, value) AS list")


def _lists(postings: DataFrame) -> DataFrame:
    return postings.groupBy("list").agg(
        count("*").alias("length"), F.min("node").alias("first")
    )


def _filter_candidate_nodes(nodes: DataFrame, minhash: MinHash) -> DataFrame:
    """Drop nodes with more singleton posting lists than the mismatches allowed for a pair (usually most nodes)."""
    max_mismatches = minhash.coordinates - minhash.min_matches
    singletons = (
        _lists(_build_postings(nodes, max_mismatches + _SCREEN_MARGIN))
        .filter("length = 1")
        .selectExpr("first AS node")
    )
    isolated = (
        singletons.groupBy("node")
        .count()
        .filter(f"count > {max_mismatches}")
        .select("node")
    )
    return materialize(
        lookup_join(
            nodes.select("node", "doc", "n_shingles", "signature"),
            isolated,
            "node",
            "anti",
        )
    )


def _compute_prefixes(nodes: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the nodes that can have a link, with their ``prefix`` and ``anchor``.

    The anchor is the most frequent first node among a node's shared posting lists. Almost all near-duplicates
    in a cluster get the same anchor, even those that differ too much to be linked to it directly.
    """
    postings = _build_postings(nodes, minhash.coordinates)
    prefixes = (
        salted_join(
            postings,
            materialize(_lists(postings).filter("length > 1")),
            ["list"],
            "inner",
            rows="length",
        )
        .groupBy("node")
        .agg(
            expr("sort_array(collect_list(struct(length, list))) AS lists"),
            mode("first", True).alias("anchor"),
        )
        .filter(f"size(lists) >= {minhash.min_matches}")
        .selectExpr(
            "node",
            f"slice(lists.list, 1, size(lists) - {minhash.min_matches - 1}) AS prefix",
            "anchor",
        )
    )
    weight_expr = f"greatest(1, n_shingles / {_SHINGLES_PER_ROW}) AS weight"
    return prefixes.join(nodes.selectExpr("node", "doc", weight_expr), "node")


def _assign_blocks(members: DataFrame) -> DataFrame:
    """Hash-partition the materialized members of each ``family`` into blocks of bounded weight."""
    n_slices = ceil(F.sum("weight") / BLOCK_ROWS.of(members)).alias("slices")
    large_families = materialize(
        members.groupBy("family").agg(n_slices).filter("slices > 1")
    )
    block_id = expr("xxhash64(family, pmod(xxhash64(node), coalesce(slices, 1)))")
    return (
        lookup_join(members, large_families, "family", "left")
        .withColumn("block", block_id)
        .drop("slices")
    )


def _filter_unresolved_members(
    members: DataFrame, unresolved_lists: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return members of the ``unresolved_lists`` that span multiple components, restricting ``prefix`` to those lists.

    A component large enough to fill a block becomes its own ``connected`` family; other nodes stay grouped by anchor.
    """
    labelled = members.join(labels, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    postings = labelled.selectExpr(
        "node", "weight", "anchor", "component", "explode(prefix) AS list"
    )
    postings = materialize(
        lookup_join(postings, unresolved_lists.select("list"), "list", "semi")
    )
    mixed_lists = (
        postings.groupBy("list")
        .agg(expr("min(component) < max(component) AS mixed"))
        .filter("mixed")
    )
    remaining = (
        lookup_join(postings, mixed_lists.select("list"), "list", "semi")
        .groupBy("node", "weight", "anchor", "component")
        .agg(collect_list("list").alias("prefix"))
    )
    large_components = (
        labels.groupBy("component")
        .count()
        .filter(col("count") >= BLOCK_ROWS.of(members))
    )
    family_expr = "if(count IS NULL, anchor, ~component) AS family"
    connected_expr = "count IS NOT NULL AS connected"
    with_sizes = lookup_join(remaining, large_components, "component", "left")
    return materialize(
        with_sizes.selectExpr("node", "weight", "prefix", family_expr, connected_expr)
    )


def _remaining_block_pairs(blocked: DataFrame) -> DataFrame:
    """Return the block pairs whose families share a posting list, excluding pairs within one connected family."""
    postings = blocked.selectExpr(
        "explode(prefix) AS list", "family", "connected"
    ).distinct()
    family_pairs = (
        postings.join(postings.selectExpr("list", "family AS other"), "list")
        .filter("family < other OR family = other AND NOT connected")
        .select("family", "other")
        .distinct()
    )
    blocks = blocked.select("family", "block").distinct()
    block_pairs = family_pairs.join(blocks.toDF("family", "low"), "family").join(
        blocks.toDF("other", "high"), "other"
    )
    return block_pairs.filter("family < other OR low <= high").select("low", "high")


def _links_in_tiles(
    texts: DataFrame, blocked: DataFrame, block_pairs: DataFrame, minhash: MinHash
) -> DataFrame:
    sides = materialize(
        block_pairs.selectExpr(
            "low", "high", "explode(array_distinct(array(low, high))) AS block"
        )
    )
    assignments = lookup_join(sides, blocked.select("node", "block"), "block")
    rows = texts.join(
        assignments.selectExpr("low", "high", "node", "block = high AS in_high"), "node"
    )
    schema = StructType.fromDDL("a bigint, b bigint")
    return materialize(
        map_groups(
            rows,
            ["low", "high"],
            "in_high",
            lambda batch: _join_block_pairs(batch, minhash),
            schema,
        )
    )


def _join_block_pairs(batch: GroupBatch, minhash: MinHash) -> Iterator[pa.Table]:
    """Join the low and high blocks of each block pair, or self-join when they are the same block."""
    threshold = Fraction(minhash.threshold).limit_denominator(1_000_000)
    min_matches = minhash.min_matches
    texts = batch.rows["text"].combine_chunks()
    nodes = batch.rows["node"].to_numpy()
    sizes = batch.sizes
    low_sizes = np.add.reduceat(~batch.rows["in_high"].to_numpy(), batch.starts)
    for chunk in slices_by_weight(
        np.add.reduceat(pc.binary_length(texts).to_numpy(), batch.starts), BATCH_BYTES
    ):
        first_row = batch.starts[chunk][0]
        shingles, offsets = minhash.shingle_sets(
            texts[first_row : first_row + sizes[chunk].sum()]
        )
        signatures = minhash.signatures(shingles, offsets)
        links = []
        for start, size, low_size in zip(
            batch.starts[chunk] - first_row, sizes[chunk], low_sizes[chunk]
        ):
            bounds = offsets[start : start + size + 1]
            join = InvertedIndexJoin(
                shingles[bounds[0] : bounds[-1]],
                bounds - bounds[0],
                signatures[start : start + size],
                threshold,
            )
            pairs = join.spanning_links(
                range(low_size or size - 1), low_size, min_matches
            )
            links += [(first_row + start + a, first_row + start + b) for a, b in pairs]
        a, b = nodes[np.array(links, np.int64).reshape(-1, 2).T]
        yield pa.table({"a": a, "b": b})
