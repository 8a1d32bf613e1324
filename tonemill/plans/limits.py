"""Configurable limits on the amount of data per task or broadcast.

Limits never affect results: when one is exceeded, the operator switches to a more distributed
plan. Each can be set in the session config, for example ``spark.tonemill.matrixPoints=2000``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class ConfigLimit:
    key: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the value configured in the Spark session of ``df``, or the default."""
        return int(df.sparkSession.conf.get(self.key, str(self.default)))


#: Maximum uncompressed size of a broadcast table.
BROADCAST_BYTES = ConfigLimit("spark.tonemill.broadcastBytes", 32 << 20)
#: Maximum number of stop words inlined into the query plan as a literal set.
LITERAL_WORDS = ConfigLimit("spark.tonemill.literalWords", 5_000)
#: Rows per block in blockwise pairwise comparisons within a group.
BLOCK_ROWS = ConfigLimit("spark.tonemill.blockRows", 1_000)
#: Maximum points in one task's full distance matrix (4,000 take about 500 MB, including working copies).
MATRIX_POINTS = ConfigLimit("spark.tonemill.matrixPoints", 4_000)
#: Number of subcells a cell is split into at each step of the nearest-neighbour search.
CELL_PIVOTS = ConfigLimit("spark.tonemill.cellPivots", 1_000)
#: Points per region when 2D space is partitioned across tasks.
REGION_POINTS = ConfigLimit("spark.tonemill.regionPoints", 500)
#: Maximum graph edges, tree nodes or points that one task may hold for a linear pass.
TASK_ROWS = ConfigLimit("spark.tonemill.taskRows", 250_000)
#: Maximum size of a CSV file that a single task may read in full.
WHOLE_FILE_BYTES = ConfigLimit("spark.tonemill.wholeFileBytes", 16 << 20)
