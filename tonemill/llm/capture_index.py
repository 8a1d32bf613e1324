"""Build a globally sorted index of web captures with an external merge sort.

Each capture becomes a CDXJ line: URL key, timestamp, and the remaining fields as JSON. Tasks sort their
lines into runs and range-partition them at sampled bounds. The runs of each range are then merged with
a loser tree. Bounds are whole lines, so a heavily captured URL is spread across many ranges.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    date_format,
    lit,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    to_json,
    trim,
    when,
)

from tonemill.functions.clock import utc_timestamp_ntz
from tonemill.functions.text import lowercase
from tonemill.llm.arrays import to_list_array
from tonemill.plans.grouped import group_for_compute
from tonemill.plans.joins import lookup_join
from tonemill.plans.limits import TASK_ROWS
from tonemill.plans.scratch import materialize, materialize_and_count

# Captures with the same URL key and timestamp are ordered by the JSON text of these fields.
_INDEX_SCHEMA = (
    "record_id string, record_type string, refers_to_record string, page_id bigint, url string, "
    "payload_digest string, payload_bytes bigint, file string, offset bigint, length bigint"
)
_URL_PATTERN = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\d*\.)?([^/?#:]*)(:[^/?#]*)?([^?#]*)\??([^#]*)"
_SAMPLES_PER_RANGE = 20
# An index line uses about as much task memory as this many edge or point rows.
_LINE_WEIGHT = 4


def url_key(url: Column | str) -> Column:
    """The sort-friendly form of an address: ``https://www.Example.org:443/a?y&x#top`` gives ``org,example)/a?x&y``."""
    normalized_url = regexp_replace(
        lowercase(coalesce(trim(url), lit(""))), r"[\x00-\x20]", "%20"
    )
    host, port, path, query = (
        regexp_extract(normalized_url, _URL_PATTERN, group) for group in range(1, 5)
    )
    return concat(
        array_join(reverse(split(host, r"\.")), ","),
        when(port.isin(":80", ":443"), "").otherwise(port),
        when(path == "", ")/").otherwise(concat(lit(")"), path)),
        when(query == "", "").otherwise(
            concat(lit("?"), array_join(sort_array(split(query, "&")), "&"))
        ),
    )


def merge_runs(runs: Iterable[Iterable[bytes]]) -> Iterator[bytes]:
    """Merge sorted runs with a loser tree, using one comparison per tree level for each line.

    Internal node ``i`` stores the run that lost the comparison there and has children ``2i`` and ``2i + 1``.
    Run ``r`` is at leaf ``num_runs + r``. An exhausted run loses every comparison.
    """
    runs = [iter(run) for run in runs] or [iter(())]
    heads = [next(run, None) for run in runs]
    num_runs = len(runs)

    def sorts_before(run: int, other: int) -> bool:
        return heads[run] is not None and (
            heads[other] is None or heads[run] < heads[other]
        )

    losers = [0] * num_runs
    winners = [0] * num_runs + list(range(num_runs))
    for node in range(num_runs - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (right, left) if sorts_before(right, left) else (left, right)
        )

    winner = winners[1]
    while heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(runs[winner], None)
        node = num_runs + winner
        while node := node // 2:
            if sorts_before(losers[node], winner):
                winner, losers[node] = losers[node], winner


def _sample_range_bounds(lines: DataFrame, num_lines: int) -> list[bytes]:
    """Return bounds that split the lines into task-sized ranges, at least one per core, from 20 samples per range."""
    num_ranges = max(
        lines.sparkSession.sparkContext.defaultParallelism,
        num_lines * _LINE_WEIGHT // TASK_ROWS.of(lines),
    )
    sample_interval = max(1, num_lines // (num_ranges * _SAMPLES_PER_RANGE))
    sample = (
        lines.filter(f"pmod(xxhash64(line), {sample_interval}) = 0")
        .distinct()
        .toArrow()["line"]
        .sort()
    )
    return sample.to_pylist()[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]


def _merge_sort_lines(lines: DataFrame, range_bounds: list[bytes]) -> DataFrame:
    """Return each ``line`` with its ``range`` id and its sorted position within that range (``place``)."""

    def sort_into_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            run = batch["line"].sort()
            range_ids = np.array(
                [bisect_left(range_bounds, line) for line in run.to_pylist()], np.int64
            )
            unique_ids, starts = np.unique(range_ids, return_index=True)
            yield pa.record_batch(
                {
                    "range": unique_ids,
                    "run": to_list_array(run, np.append(starts, len(run))),
                }
            )

    def merge_range(runs: pa.Table) -> pa.Table:
        merged = pa.array(merge_runs(runs["run"].to_pylist()), pa.binary())
        positions = np.arange(len(merged))
        return pa.table(
            {
                "range": pa.repeat(runs["range"][0], len(merged)),
                "place": positions,
                "line": merged,
            }
        )

    runs = lines.mapInArrow(sort_into_runs, "range bigint, run array<binary>")
    return group_for_compute(runs, "range").applyInArrow(
        merge_range, "range bigint, place bigint, line binary"
    )


def build_capture_index(records: DataFrame) -> DataFrame:
    """Index the response and revisit rows of ``records``, the output of ``warc.read_records``.

    Each row gets a ``url_key``, a 14-digit UTC ``timestamp``, a 0-based global ``position`` ordered by those
    two columns, and a 1-based ``capture_number`` among the ``n_captures`` for its key. Null URLs are treated
    as empty, null timestamps sort first, ties are broken by record id, and duplicate rows are kept. Payloads
    and other columns are dropped.
    """
    timestamp = coalesce(
        date_format(utc_timestamp_ntz(col("captured_at")), "yyyyMMddHHmmss"), lit("-")
    )
    fields_json = to_json(
        struct(*(field.split()[0] for field in _INDEX_SCHEMA.split(", ")))
    )
    line = (
        concat_ws(" ", url_key("url"), timestamp, fields_json)
        .cast("binary")
        .alias("line")
    )
    lines, num_lines = materialize_and_count(
        records.filter("record_type IN ('response', 'revisit')").select(line)
    )

    merged = _merge_sort_lines(lines, _sample_range_bounds(lines, num_lines))
    index = materialize(
        merged.withColumn(
            "parts", split(col("line").cast("string"), " ", 3)
        ).selectExpr(
            "range",
            "place",
            "parts[0] AS url_key",
            "nullif(parts[1], '-') AS timestamp",
            f"inline(array(from_json(parts[2], '{_INDEX_SCHEMA}')))",
        )
    )
    preceding_rows = F.sum("count").over(Window.orderBy("range")) - col("count")
    range_offsets = (
        index.groupBy("range").count().select("range", preceding_rows.alias("start"))
    )
    ranked = lookup_join(index, materialize(range_offsets), "range")
    ranked = ranked.selectExpr(
        "start + place AS position", "* EXCEPT (range, place, start)"
    )
    url_stats = (
        ranked.groupBy("url_key")
        .agg(F.min("position").alias("first"), count("*").alias("n"))
        .filter("n > 1")
    )
    return lookup_join(ranked, url_stats, "url_key", "left").selectExpr(
        "* EXCEPT (first, n)",
        "position - coalesce(first, position) + 1 AS capture_number",
        "coalesce(n, 1) AS n_captures",
    )
