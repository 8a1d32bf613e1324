"""Lexicon-based sentiment scoring with support for modifiers and negation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, log, size

from tonemill.functions.labels import polarity_label, polarity_sign_label
from tonemill.functions.numbers import round_for_comparison
from tonemill.functions.text import word_tokens
from tonemill.operators.cleaning import StopList, clean_for_eval, clean_for_stream
from tonemill.plans.lookup import LookupTable
from tonemill.plans.projection import evaluate_once

NEGATORS = ("no", "not", "n't", "never")
#: Negation flips and dampens polarity: "not good" is mildly negative rather than the opposite of "good".
NEGATION_FACTOR = -0.5


def _word_scores_sql(tokens_column: str, entries_column: str) -> str:
    """Build SQL for each token's score, or null if unscored. ``entries_column`` holds the tokens' lexicon entries."""
    negators_sql = ", ".join("'" + word.replace("'", r"\'") + "'" for word in NEGATORS)
    modifier = f"get({entries_column}, i - 1)"
    follows_negator = f"get({tokens_column}, i - 1) IN ({negators_sql})"
    modifier_follows_negator = f"get({tokens_column}, i - 2) IN ({negators_sql})"

    def clamp(value: str) -> str:
        return f"greatest(-1D, least(1D, {value}))"

    return f"""transform({entries_column}, (word, i) -> CASE
        WHEN word IS NULL OR (word.is_modifier AND get({entries_column}, i + 1) IS NOT NULL) THEN NULL
        WHEN {modifier}.is_modifier AND ({follows_negator} OR {modifier_follows_negator})
            THEN {NEGATION_FACTOR}D * {clamp(f"coalesce(try_divide(word.polarity, {modifier}.intensity), 0D)")}
        WHEN {modifier}.is_modifier THEN {clamp(f"word.polarity * {modifier}.intensity")}
        WHEN {follows_negator} THEN {NEGATION_FACTOR}D * word.polarity
        ELSE word.polarity END)"""


class Lexicon:
    """Sentiment scorer backed by a lookup table of ``term``, ``polarity``, ``intensity`` and ``is_modifier``.

    A text's polarity is the mean score of its lexicon words, or 0 if it has none. A modifier directly
    before a lexicon word is not scored itself but multiplies that word's score by its intensity. A
    negator directly before the word or its modifier flips the sign and halves the score, and the
    score is then divided by the modifier's intensity instead of multiplied.
    """

    def __init__(self, lexicon_df: DataFrame):
        self._entries = LookupTable(
            lexicon_df, "term", expr("struct(polarity, intensity, is_modifier)")
        )

    def polarity(
        self,
        df: DataFrame,
        tokens_column: str = "tokens",
        output_column: str = "polarity",
    ) -> DataFrame:
        """Add the polarity of the token array in ``tokens_column``, from -1 to 1, as ``output_column``."""
        enriched_df = self._entries.attach(df, col(tokens_column), "_entries")
        scored_df = evaluate_once(
            enriched_df,
            "_scores",
            expr(f"array_compact({_word_scores_sql(tokens_column, '_entries')})"),
        )
        mean_score = expr(
            "if(size(_scores) > 0, aggregate(_scores, 0D, (total, score) -> total + score) / size(_scores), 0D)"
        )
        return evaluate_once(
            scored_df, output_column, round_for_comparison(mean_score)
        ).drop("_entries", "_scores")

    def predict(self, labeled_df: DataFrame, stop_list: StopList) -> DataFrame:
        """Apply evaluation preprocessing to ``text``, then add ``polarity`` and the ``predicted`` class."""
        scored_df = self.polarity(clean_for_eval(labeled_df, stop_list))
        return scored_df.withColumn("predicted", polarity_label(col("polarity"))).drop(
            "tokens"
        )

    def label_posts(self, posts: DataFrame, stop_list: StopList) -> DataFrame:
        """Apply streaming preprocessing to ``full_text``, then add ``polarity`` and a sign-based ``sentiment``."""
        scored_df = self.polarity(clean_for_stream(posts, stop_list))
        return scored_df.withColumn("sentiment", polarity_sign_label(col("polarity")))


def lexicon_gaps(
    labeled_df: DataFrame,
    lexicon_df: DataFrame,
    stop_list: StopList,
    min_log_odds: float = 1.0,
    min_z: float = 1.645,
) -> DataFrame:
    """Find words missing from ``lexicon_df`` that are strongly associated with positive or negative posts.

    A word's smoothed ``log_odds`` compares its relative document frequency in the two classes, and its
    ``z_score`` divides that by the standard error. Both must meet their threshold in absolute value.
    """
    polar_df = labeled_df.filter("label IN ('positive', 'negative')")
    count_exprs = [
        expr(f"count_if(label = '{label}') AS n_{label}")
        for label in ("positive", "negative")
    ]
    class_totals = polar_df.agg(*count_exprs).first().asDict()
    positive_freq, negative_freq = (
        (col(column) + 0.5) / (total + 1) for column, total in class_totals.items()
    )
    tokens = clean_for_eval(polar_df, stop_list).selectExpr(
        "label", "explode(array_distinct(tokens)) AS word"
    )
    word_counts = (
        tokens.groupBy("word").agg(*count_exprs).filter(size(word_tokens("word")) > 0)
    )
    scored_df = (
        word_counts.join(lexicon_df.selectExpr("term AS word"), "word", "left_anti")
        .withColumn("log_odds", log(positive_freq) - log(negative_freq))
        .withColumn(
            "z_score",
            expr("log_odds / sqrt(1 / (n_positive + 0.5D) + 1 / (n_negative + 0.5D))"),
        )
    )
    significant_df = scored_df.filter(
        (F.abs(round_for_comparison("log_odds")) >= min_log_odds)
        & (F.abs(round_for_comparison("z_score")) >= min_z)
    )
    return significant_df.selectExpr(
        "word", "if(log_odds > 0, 'positive', 'negative') AS side", "* EXCEPT (word)"
    )
