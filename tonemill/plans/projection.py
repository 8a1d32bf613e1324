"""Control where expensive expressions are evaluated in the query plan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def evaluate_once(df: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add a column that is computed once per row, regardless of how often it is referenced downstream.

    With plain ``withColumn``, predicate pushdown copies the expression into every filter that
    references it. Exploding a single-element array creates an optimizer barrier that prevents this inlining.
    """
    return df.withColumn(name, explode(array(expression)))
