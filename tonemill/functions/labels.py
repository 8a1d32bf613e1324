"""Column expressions that map scores to sentiment labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, when

#: Labels produced by the live job.
SENTIMENTS = ("Positive", "Negative", "Neutral")
#: Labels used in hand-labelled corpora.
CLASSES = ("positive", "negative", "neutral")


def nb_label(positive_score: Column, negative_score: Column) -> Column:
    """Return the sentiment with the higher score, or ``Neutral`` on a tie."""
    label = when(positive_score > negative_score, "Positive").when(
        positive_score < negative_score, "Negative"
    )
    return label.otherwise("Neutral")


def polarity_label(
    polarity: Column, upper: Column | float = 0.4, lower: Column | float = 0.0
) -> Column:
    """Return ``positive`` above ``upper``, ``negative`` below ``lower``, and ``neutral`` in between (inclusive)."""
    return (
        when(polarity > upper, "positive")
        .when(polarity < lower, "negative")
        .otherwise("neutral")
    )


def polarity_sign_label(polarity: Column) -> Column:
    """Map the sign of ``polarity`` to one of the live job's labels."""
    return nb_label(polarity, lit(0.0))
