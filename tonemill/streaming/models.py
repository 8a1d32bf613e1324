"""Streaming jobs for incremental model updates and scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tonemill.operators.cleaning import StopList, clean_documents
from tonemill.operators.naive_bayes import count_terms, model_updates_table
from tonemill.operators.posts import parse_lines, resolve_full_text
from tonemill.operators.spam import SpamModel
from tonemill.operators.tfidf import document_frequencies, document_terms
from tonemill.plans.sizing import spread
from tonemill.sources.appends import append_batch_idempotent, read_appended_batches
from tonemill.sources.versioned import CountTable
from tonemill.streaming.runner import DEFAULT_TRIGGER_INTERVAL, start


def start_model_updates(
    reviews: DataFrame, model_path: str, interval: str | None = DEFAULT_TRIGGER_INTERVAL
) -> StreamingQuery:
    """Update the model that ``NaiveBayesModel.load`` reads from ``model_path`` with incoming labelled reviews."""
    updates = model_updates_table(reviews.sparkSession, model_path)
    return start(
        reviews,
        model_path,
        lambda batch, batch_id: updates.upsert(count_terms(spread(batch)), batch_id),
        interval,
    )


def document_frequency_table(spark: SparkSession, output: str) -> CountTable:
    """Return the table that ``start_frequency_updates`` maintains under ``output``, for use with ``tfidf.idf``."""
    return CountTable(
        spark, f"{output}/frequencies", "term string, df bigint", keys=["term"]
    )


def start_frequency_updates(
    emails: DataFrame,
    stop_list: StopList,
    output: str,
    interval: str | None = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Update the document frequencies and the total document count with incoming emails."""
    frequencies = document_frequency_table(emails.sparkSession, output)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        terms = document_terms(clean_documents(spread(batch), stop_list), stop_list)
        frequencies.upsert(document_frequencies(terms), batch_id)

    return start(emails, output, on_batch, interval)


def start_spam_scoring(
    lines: DataFrame,
    model: SpamModel,
    stop_list: StopList,
    output: str,
    interval: str | None = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Append the spam score of each incoming post to ``output/scores``."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        posts = resolve_full_text(parse_lines(spread(batch)))
        append_batch_idempotent(
            model.score_texts(posts, stop_list, "full_text").select("line_id", "score"),
            f"{output}/scores",
            batch_id,
        )

    return start(lines, output, on_batch, interval)


def read_spam_scores(spark: SparkSession, output: str) -> DataFrame:
    """Read the scores that ``start_spam_scoring`` has written so far."""
    return read_appended_batches(
        spark, f"{output}/scores", "line_id bigint, score double"
    )
