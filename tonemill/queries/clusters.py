"""Hierarchical clustering queries over map points, embeddings and emails."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tonemill.jobs.clustering import cluster_table
from tonemill.operators.clustering import approximate, linkage, points, quality
from tonemill.operators.clustering.spanning import spanning_tree
from tonemill.operators.clustering.trees import MergeTrees
from tonemill.plans.ranking import number_rows
from tonemill.plans.scratch import materialize, scratch_folder
from tonemill.queries import inputs
from tonemill.sources.tables import read_table

_MERGE_COLUMNS = ("step", "left_node", "right_node", "height", "size")


def _read_point_sets(spark: SparkSession, data_dir: str) -> points.Points:
    return points.to_points(
        read_table(spark, data_dir, "map_points"),
        "point_id",
        ["x", "y"],
        group="set_id",
    )[0]


def _read_all_points(spark: SparkSession, data_dir: str) -> points.Points:
    return points.to_points(
        read_table(spark, data_dir, "map_points"), "point_id", ["x", "y"]
    )[0]


def _compute_merges(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return (
        linkage.merge_trees(_read_point_sets(spark, data_dir), [name])
        .merges()
        .select("group.*", *_MERGE_COLUMNS)
    )


def _build_and_save_trees(
    spark: SparkSession, data_dir: str, *linkages: str
) -> MergeTrees:
    return linkage.merge_trees(_read_point_sets(spark, data_dir), linkages).save(
        f"{scratch_folder(spark)}/trees"
    )


def hierarchical_clustering_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each point set into three clusters by single, complete and average linkage, and save the merge trees."""
    return cluster_table(
        read_table(spark, data_dir, "map_points"),
        "point_id",
        ["x", "y"],
        scratch_folder(spark),
        group="set_id",
    )


def pair_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Euclidean distances within each point set."""
    return points.pair_distances(_read_point_sets(spark, data_dir)).selectExpr(
        "a AS point_a", "b AS point_b", "group.*", "distance"
    )


def linkage_single(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each set's merge tree with single linkage (minimum pairwise distance between clusters)."""
    return _compute_merges(spark, data_dir, "single")


def linkage_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each set's merge tree with complete linkage (maximum pairwise distance between clusters)."""
    return _compute_merges(spark, data_dir, "complete")


def linkage_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each set's merge tree with average linkage (mean pairwise distance between clusters)."""
    return _compute_merges(spark, data_dir, "average")


def dendrogram_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position, depth and merge height of every leaf in each dendrogram."""
    leaves_df = _build_and_save_trees(spark, data_dir, *linkage.LINKAGES).leaf_order()
    return leaves_df.selectExpr(
        "linkage", "id AS point_id", "group.*", "leaf_pos", "depth", "join_height"
    )


def recut_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut the saved average-linkage trees into 2, 3, 5 and 10 clusters without reclustering."""
    cuts_df = _build_and_save_trees(spark, data_dir, "average").cut(2, 3, 5, 10)
    return cuts_df.selectExpr("k", "id AS point_id", "group.*", "cluster_id")


def cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, centroid and bounds of each set's three clusters for each linkage method."""
    assignments_df = linkage.flat_clusters(_read_point_sets(spark, data_dir))
    summary_df = quality.cluster_summary(
        assignments_df,
        read_table(spark, data_dir, "map_points"),
        "point_id",
        ["x", "y"],
    )
    return summary_df.select(
        *("group.*" if column == "group" else column for column in summary_df.columns)
    )


def linkage_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the agreement between each pair of linkage methods on each set's three clusters."""
    agreement_df = quality.linkage_agreement(
        linkage.flat_clusters(_read_point_sets(spark, data_dir))
    )
    return agreement_df.selectExpr("group.*", "* EXCEPT (group)")


def linkage_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the silhouette score per point set and linkage method, and identify the best method."""
    point_sets = _read_point_sets(spark, data_dir)
    return quality.silhouette_scores(
        linkage.flat_clusters(point_sets), point_sets
    ).selectExpr("group.*", "* EXCEPT (group)")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each label's 64-dimensional embeddings into three clusters with each linkage method."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return cluster_table(
        embeddings_df,
        "vec_id",
        "embedding",
        scratch_folder(spark),
        group="label",
        dimensions=64,
        rounded=True,
    )


def folder_mail_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each folder's emails into three clusters by average linkage on their spam TF-IDF vectors."""
    term_counts_df, model = inputs.spam_corpus(spark, data_dir)
    mail_points, _ = points.to_points(
        model.tfidf(term_counts_df),
        "mail_id",
        "vector",
        "folder_id",
        len(model.vocabulary),
        rounded=True,
    )
    clusters_df = quality.with_cluster_sizes(
        linkage.flat_clusters(mail_points, linkages=["average"])
    )
    return clusters_df.selectExpr(
        "id AS mail_id", "group.*", "cluster_id", "cluster_size"
    )


def global_spanning_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the minimum spanning tree over all points, with edges numbered by ascending distance."""
    edges_df = number_rows(
        materialize(spanning_tree(_read_all_points(spark, data_dir))),
        [],
        ["height", "a", "b"],
        "step",
    )
    return edges_df.selectExpr(
        "a AS point_a", "b AS point_b", "step", "height AS distance"
    )


def global_single_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split all points into three clusters by exact single linkage."""
    return linkage.single_linkage_clusters(
        _read_all_points(spark, data_dir)
    ).withColumnRenamed("id", "point_id")


def single_linkage_height_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all points by single linkage with a distance threshold of 10."""
    return linkage.single_linkage_cut(
        _read_all_points(spark, data_dir), max_height=10
    ).withColumnRenamed("id", "point_id")


def complete_linkage_height_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all points by exact complete linkage with a maximum cluster diameter of 25."""
    return linkage.complete_linkage_cut(
        _read_all_points(spark, data_dir), max_height=25
    ).withColumnRenamed("id", "point_id")


def approx_global_average_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an approximate average-linkage merge tree over all points."""
    return approximate.approximate_average_tree(
        _read_all_points(spark, data_dir)
    ).select(*_MERGE_COLUMNS)


def approx_global_complete_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split all points into three clusters by approximate complete linkage."""
    return approximate.approximate_complete_clusters(
        _read_all_points(spark, data_dir)
    ).withColumnRenamed("id", "point_id")
