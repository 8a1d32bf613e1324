"""Shared test assertions and input builders."""

import json
import math
from datetime import UTC, datetime

from tonemill.sources.tables import SCHEMAS

NOON = datetime(2024, 3, 5, 12, tzinfo=UTC)


def _sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [round(value, 7) for value in row if isinstance(value, float)]


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=2e-9)
    return left == right


def assert_rows(actual, expected):
    """Assert that the rows are equal, ignoring order. Floats may differ in the ninth decimal place."""
    actual = sorted(
        map(tuple, actual.collect() if hasattr(actual, "collect") else actual),
        key=_sort_key,
    )
    expected = sorted(map(tuple, expected), key=_sort_key)
    for got, want in zip(actual, expected):
        assert len(got) == len(want) and all(
            map(_values_match, got, want)
        ), f"{got} != {want}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def post(text, **fields):
    """Return a JSON feed line for a post that is English and untruncated by default."""
    return json.dumps({"truncated": False, "lang": "en", "text": text, **fields})


def feed(spark, raw_lines, keyword="spark", first_id=0, received_at=NOON):
    rows = [
        (line_id, keyword, received_at, line)
        for line_id, line in enumerate(raw_lines, first_id)
    ]
    return spark.createDataFrame(rows, SCHEMAS["feed_lines"])


def table(spark, name, rows):
    return spark.createDataFrame(
        [row if isinstance(row, tuple) else (row,) for row in rows], SCHEMAS[name]
    )
