"""Brute-force reference for agglomerative clustering: one merge at a time, using exact pairwise distances."""

from collections import Counter
from itertools import combinations

import numpy as np


def distance_matrix(points):
    """Return the sorted ids and their Euclidean distance matrix, given a dict from id to coordinates."""
    ids = sorted(points)
    coords = np.array([points[i] for i in ids], float)
    return ids, np.sqrt(((coords[:, None] - coords) ** 2).sum(axis=2))


def spanning_tree(points):
    """Return the minimum spanning tree edges ``(a, b, distance)`` in the order Kruskal's algorithm adds them."""
    ids, matrix = distance_matrix(points)
    components = np.arange(len(ids))
    edges = []
    for distance, a, b in sorted(
        (matrix[a, b], a, b) for a, b in combinations(range(len(ids)), 2)
    ):
        if components[a] != components[b]:
            components[components == components[b]] = components[a]
            edges.append((ids[a], ids[b], float(distance)))
    return edges


def merges(points, linkage, rounded=False):
    """Return the merge tree as ``(step, left_node, right_node, height, size)`` rows."""
    ids, matrix = distance_matrix(points)
    members = {node: [node] for node in range(len(ids))}

    def merge_priority(left, right):
        distances = matrix[np.ix_(members[left], members[right])]
        if linkage == "average":
            return round(float(distances.mean()), 9), *sorted(
                (min(members[left]), min(members[right]))
            )
        distances = distances.round(9) if rounded else distances
        if linkage == "complete":
            return float(distances.max()), *sorted(
                (min(members[left]), min(members[right]))
            )
        closest = np.argwhere(distances == distances.min())
        return float(distances.min()), *min(
            sorted((members[left][i], members[right][j])) for i, j in closest
        )

    queue = {pair: merge_priority(*pair) for pair in combinations(members, 2)}
    rows = []
    for step in range(len(ids) - 1):
        left, right = min(queue, key=queue.get)
        new_node = len(ids) + step
        members[new_node] = members.pop(left) + members.pop(right)
        rows.append((step, left, right, queue[left, right][0], len(members[new_node])))
        queue = {
            pair: value
            for pair, value in queue.items()
            if pair[0] in members and pair[1] in members
        }
        queue.update(
            {
                (other, new_node): merge_priority(other, new_node)
                for other in members
                if other != new_node
            }
        )
    return rows


def cluster_labels_after_merges(points, tree):
    """Map each point to the smallest id in its cluster after applying the merges in ``tree``."""
    members = {node: [point] for node, point in enumerate(sorted(points))}
    for step, left, right, _, _ in tree:
        members[len(points) + step] = members.pop(left) + members.pop(right)
    return {point: min(cluster) for cluster in members.values() for point in cluster}


def cut(points, linkage, k=3, rounded=False):
    return cluster_labels_after_merges(
        points, merges(points, linkage, rounded)[: max(0, len(points) - k)]
    )


def below(points, linkage, height):
    return cluster_labels_after_merges(
        points, [row for row in merges(points, linkage) if row[3] <= height]
    )


def with_cluster_size_rows(clusters):
    """Return ``(id, cluster_id, cluster_size)`` rows."""
    sizes = Counter(clusters.values())
    return [
        (point, cluster_id, sizes[cluster_id]) for point, cluster_id in clusters.items()
    ]


def complete_linkage_clusters(points, height):
    """Return ``(id, cluster_id, cluster_size, diameter)`` rows for complete linkage cut at ``height``."""
    clusters = below(points, "complete", height)
    diameters = {
        cluster_id: float(
            distance_matrix(
                {i: points[i] for i in points if clusters[i] == cluster_id}
            )[1].max()
        )
        for cluster_id in set(clusters.values())
    }
    return [(*row, diameters[row[1]]) for row in with_cluster_size_rows(clusters)]


def assert_close_to_average_linkage(points, tree):
    """Assert that each merge is within 25% of either cluster's best alternative and reports its height within 10%."""
    ids, matrix = distance_matrix(points)
    assert [merge.step for merge in tree] == list(range(len(ids) - 1))
    members = {node: [node] for node in range(len(ids))}
    for merge in tree:
        left, right = members.pop(merge.left_node), members.pop(merge.right_node)
        height = matrix[np.ix_(left, right)].mean()
        other_heights = [
            matrix[np.ix_(side, other)].mean()
            for side in (left, right)
            for other in members.values()
        ]
        assert height <= 1.25 * min(other_heights, default=height), merge
        assert abs(merge.height - height) <= 0.1 * height, merge
        assert merge.left_node < merge.right_node and merge.size == len(
            left + right
        ), merge
        members[len(ids) + merge.step] = left + right


def dendrogram(points, tree):
    """Return ``(id, leaf_pos, depth, join_height)`` rows in depth-first order, visiting the higher child first."""
    ids, n = sorted(points), len(points)
    rows, stack = [], [(2 * n - 2, 0, None)]
    while stack:
        node, depth, join_height = stack.pop()
        if node < n:
            rows.append((ids[node], len(rows), depth, join_height))
            continue
        _, left, right, height, _ = tree[node - n]
        for child in sorted(
            (left, right),
            key=lambda child: (
                round(tree[child - n][3], 9) if child >= n else 0,
                child,
            ),
        ):
            stack.append((child, depth + 1, height))
    return rows


def silhouette(points, clusters):
    ids, matrix = distance_matrix(points)
    labels = np.array([clusters[i] for i in ids])
    scores = []
    for row, label in zip(matrix, labels):
        n_others = (labels == label).sum() - 1
        intra = row[labels == label].sum() / n_others if n_others else None
        nearest = min(row[labels == other].mean() for other in set(labels) - {label})
        scores.append(
            (nearest - intra) / max(nearest, intra)
            if n_others and max(nearest, intra)
            else 0.0
        )
    return round(float(np.mean(scores)), 9)
