"""Aggregate reports over posts with a ``sentiment`` column. Each uses partial aggregation before the shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count_if,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    unix_date,
    unix_micros,
)

from tonemill.functions.clock import HOUR, period_start, utc_date
from tonemill.functions.labels import SENTIMENTS
from tonemill.functions.numbers import round_for_comparison
from tonemill.functions.text import hashtags
from tonemill.operators.counts import TOP_K, label_counts, top_labels
from tonemill.operators.graph import with_components
from tonemill.operators.naive_bayes import post_terms
from tonemill.operators.posts import match_watchlist
from tonemill.plans.scratch import materialize


def _sentiment_count_columns() -> list[Column]:
    return [
        expr(f"count_if(sentiment = '{sentiment}') AS n_{sentiment.lower()}")
        for sentiment in SENTIMENTS
    ]


def sentiment_shares(scored: DataFrame) -> DataFrame:
    """Return each sentiment's post count, ``share`` of the total and ``rank``."""
    ranked = top_labels(label_counts(scored, "sentiment"), label="sentiment")
    return ranked.selectExpr("sentiment", "n", "n / sum(n) OVER () AS share", "rank")


def daily_net_sentiment(scored: DataFrame) -> DataFrame:
    """Compute net sentiment, (positive - negative) / total, and its day-over-day change per keyword and UTC day."""
    daily_counts = scored.groupBy(
        "keyword", utc_date("received_at").alias("received_date")
    ).agg(*_sentiment_count_columns())
    net_sentiment = daily_counts.selectExpr(
        "*",
        "(n_positive - n_negative) / (n_positive + n_negative + n_neutral) AS balance",
    )
    previous_day_window = (
        Window.partitionBy("keyword")
        .orderBy(unix_date("received_date"))
        .rangeBetween(-1, -1)
    )
    return net_sentiment.withColumn(
        "balance_change",
        round_for_comparison(
            col("balance") - F.max("balance").over(previous_day_window)
        ),
    )


def windowed_counts(
    scored: DataFrame, window_seconds: int = HOUR, late_seconds: int = 600
) -> DataFrame:
    """Count posts and late arrivals per keyword, sentiment and tumbling event-time window."""
    with_event_time = scored.selectExpr(
        "*", "coalesce(created_at, received_at) AS written_at"
    )
    delay_micros = unix_micros("received_at") - unix_micros("written_at")
    windows = with_event_time.groupBy(
        "keyword",
        period_start("written_at", window_seconds).alias("window_start"),
        "sentiment",
    )
    return windows.agg(
        expr("count(*) AS n"),
        count_if(delay_micros > late_seconds * 1_000_000).alias("n_late"),
    )


def hashtag_sentiment(scored: DataFrame) -> DataFrame:
    """Count posts per hashtag and sentiment. A post counts once for each of its distinct hashtags."""
    post_hashtags = scored.withColumn(
        "hashtag", explode(array_distinct(hashtags("full_text")))
    )
    return post_hashtags.groupBy("hashtag").agg(*_sentiment_count_columns())


def sentiment_by_rule(scored: DataFrame, rules: DataFrame) -> DataFrame:
    """Count posts per tracking rule and sentiment. A post counts once for each rule that it matches."""
    return (
        match_watchlist(scored, rules, keep=["sentiment"])
        .groupBy("rule_id")
        .agg(*_sentiment_count_columns())
    )


def top_terms(scored: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the top ``k`` terms in the cleaned ``tokens`` by document frequency, per keyword and sentiment."""
    counts = label_counts(
        scored.withColumn("term", explode(post_terms("tokens"))),
        "keyword",
        "sentiment",
        "term",
    )
    ranked = top_labels(counts, k, "term", by=["keyword", "sentiment"])
    return ranked.select("keyword", "sentiment", "rank", "term", "n")


def repost_amplification(scored: DataFrame) -> DataFrame:
    """Count reposts and distinct originals, and find the most reposted original, per keyword and sentiment."""
    per_original = scored.groupBy("keyword", "sentiment", "original_id").agg(
        expr("count(*) AS posts"), expr("count_if(is_repost) AS reposts")
    )
    totals = per_original.groupBy("keyword", "sentiment").agg(
        expr("sum(posts) AS n"),
        expr("sum(reposts) AS n_reposts"),
        expr("count(original_id) AS n_originals"),
        expr(
            "min(struct(-posts AS negated, original_id)) FILTER (WHERE original_id IS NOT NULL) AS top"
        ),
    )
    return totals.selectExpr(
        "* EXCEPT (top)",
        "top.original_id AS top_original_id",
        "coalesce(-top.negated, 0) AS top_reposts",
    )


def approx_distinct_authors(scored: DataFrame) -> DataFrame:
    """Count posts and estimate distinct authors (HyperLogLog, standard error under 1%) per keyword and sentiment."""
    author_estimate = hll_sketch_estimate(hll_sketch_agg("user_id", 14))
    return scored.groupBy("keyword", "sentiment").agg(
        expr("count(*) AS n"), author_estimate.alias("authors")
    )


def count_by_spam_threshold(scored: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Count clean and spam posts per keyword and sentiment. Spam has a ``score`` of at least ``min_score``."""
    flagged = scored.withColumn("is_spam", round_for_comparison("score") >= min_score)
    return flagged.groupBy("keyword", "sentiment").agg(
        expr("count_if(NOT is_spam) AS n_clean"), expr("count_if(is_spam) AS n_spam")
    )


def sentiment_by_geo_area(scored: DataFrame, cells_per_degree: int = 4) -> DataFrame:
    """Count posts by sentiment per connected area of non-empty grid cells. An area's id is its smallest ``line_id``."""
    # Cell ids are in column-major order, with a padding row so that the poles are not adjacent.
    stride = 180 * cells_per_degree + 2
    cell = expr(
        f"floor(lon * {cells_per_degree}) * {stride} + floor(lat * {cells_per_degree}) AS cell"
    )
    geotagged = scored.filter("lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90")
    cells = materialize(
        geotagged.groupBy(cell).agg(
            expr("min(line_id) AS first_line"), *_sentiment_count_columns()
        )
    )

    candidate_edges = cells.selectExpr(
        "cell AS a",
        f"explode(array(cell + 1, cell + {stride - 1}, cell + {stride}, cell + {stride + 1})) AS b",
    )
    edges = candidate_edges.join(cells.selectExpr("cell AS b"), "b", "left_semi")
    totals = [
        expr(f"sum(n_{sentiment.lower()}) AS n_{sentiment.lower()}")
        for sentiment in SENTIMENTS
    ]
    areas = with_components(cells, "cell", edges).groupBy("component")
    return areas.agg(
        expr("min(first_line) AS area_id"), expr("count(*) AS n_cells"), *totals
    ).drop("component")
