"""Queries that read, tokenize and clean text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import posexplode

from tonemill.functions import text
from tonemill.operators import cleaning
from tonemill.plans.scratch import scratch_folder
from tonemill.queries import inputs
from tonemill.sources import csv_files
from tonemill.sources.documents import read_documents, write_documents
from tonemill.sources.tables import read_texts


def read_labeled_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the hand-labeled posts from the CSV files, quarantining records with too few fields or no label."""
    return csv_files.read_labeled_csv(
        read_texts(spark, data_dir, "corpus_files"), f"{scratch_folder(spark)}/records"
    )


def rejected_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CSV records with too few fields or no label, along with their source file so they can be fixed."""
    return csv_files.rejected_records(
        csv_files.csv_records(read_texts(spark, data_dir, "corpus_files"))
    )


def read_mail_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the mails to a directory tree, one file per mail, and read them back with IDs parsed from the paths."""
    documents_dir = scratch_folder(spark)
    write_documents(
        read_texts(spark, data_dir, "mail_files").selectExpr(
            "folder_id AS folder", "mail_id AS name", "text"
        ),
        documents_dir,
    )
    return read_documents(spark, documents_dir).selectExpr(
        "bigint(name) AS mail_id",
        "bigint(folder) AS folder_id",
        "text",
        "bigint(length(text)) AS n_chars",
    )


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each mail into one row per word or punctuation token, with its position."""
    return read_texts(spark, data_dir, "mail_files").select(
        "mail_id", posexplode(text.tokenize("text")).alias("pos", "token")
    )


def mask_post_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase the labeled posts, mask URLs and mentions, and strip the ``#`` from hashtags."""
    return read_texts(spark, data_dir, "labeled_posts").select(
        "post_id", text.mask_text("text").alias("masked")
    )


def strip_text_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each of the four symbol-stripping functions independently to the raw labeled posts."""
    return read_texts(spark, data_dir, "labeled_posts").select(
        "post_id",
        text.strip_colons("text").alias("no_colons"),
        text.strip_mojibake("text").alias("no_mojibake"),
        text.strip_emoji("text").alias("no_emoji"),
        text.blank_non_ascii("text").alias("ascii_only"),
    )


def clean_eval_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the labeled posts for evaluation, preserving non-ASCII text."""
    cleaned_df = cleaning.clean_for_eval(
        read_texts(spark, data_dir, "labeled_posts"), inputs.stop_list(spark, data_dir)
    )
    return cleaned_df.select("post_id", text.join_tokens("tokens").alias("clean_text"))


def clean_stream_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the feed posts for live scoring, reducing them to ASCII tokens."""
    cleaned_df = cleaning.clean_for_stream(
        inputs.feed_texts(spark, data_dir), inputs.stop_list(spark, data_dir)
    )
    return cleaned_df.select("line_id", text.join_tokens("tokens").alias("clean_text"))


def stem_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct word in the mails with its stem and occurrence count."""
    return cleaning.stem_corpus(read_texts(spark, data_dir, "mail_files"))


def clean_mail_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove stop words from each mail and stem the remaining tokens."""
    return inputs.cleaned_mails(spark, data_dir).select("mail_id", "clean_text")
