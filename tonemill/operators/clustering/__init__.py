"""Agglomerative clustering with single, complete and average linkage.

The entry points are in ``linkage``. A dataset that fits in one distance matrix is clustered in a single task
(``matrix``). Larger datasets are processed region by region (``regions``, ``spanning``, ``merging``),
producing *links*: rows with a ``group``, two point ids ``a < b`` and the ``height`` at which their
clusters merge. ``trees`` builds dendrograms from the links and cuts them into flat clusters.
"""
