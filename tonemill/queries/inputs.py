"""Models and preprocessed tables built from a data directory and shared by several queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tonemill.operators import posts, spam
from tonemill.operators.cleaning import StopList, clean_documents
from tonemill.operators.lexicon import Lexicon
from tonemill.operators.naive_bayes import NaiveBayesModel, PostClassifier
from tonemill.plans.scratch import materialize
from tonemill.sources.tables import read_table, read_texts


def stop_list(spark: SparkSession, data_dir: str) -> StopList:
    return StopList(read_table(spark, data_dir, "stop_words"))


def lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    return Lexicon(read_table(spark, data_dir, "polarity_lexicon"))


def sentiment_model(spark: SparkSession, data_dir: str) -> NaiveBayesModel:
    return NaiveBayesModel.train(read_texts(spark, data_dir, "training_reviews"))


def classifier(spark: SparkSession, data_dir: str) -> PostClassifier:
    return PostClassifier(sentiment_model(spark, data_dir), stop_list(spark, data_dir))


def parsed_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse all feed lines."""
    return posts.parse_lines(read_texts(spark, data_dir, "feed_lines"))


def feed_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed posts that have text, in any language."""
    return posts.resolve_full_text(parsed_feed(spark, data_dir))


def scored_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's tracked posts with the sentiment predicted by the trained model."""
    return classifier(spark, data_dir).classify(
        posts.tracked_posts(parsed_feed(spark, data_dir))
    )


def cleaned_mails(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_documents(
        read_texts(spark, data_dir, "mail_files"), stop_list(spark, data_dir)
    )


def spam_dictionary(spark: SparkSession, data_dir: str) -> list[int]:
    return spam.dictionary_counts(
        read_table(spark, data_dir, "spam_dictionary"), stop_list(spark, data_dir)
    )


def spam_corpus(spark: SparkSession, data_dir: str) -> tuple[DataFrame, spam.SpamModel]:
    """Return the spam term counts per email and the model fitted on those counts and the spam dictionary."""
    term_counts_df = materialize(spam.term_counts(cleaned_mails(spark, data_dir)))
    return term_counts_df, spam.SpamModel.fit(
        term_counts_df, spam_dictionary(spark, data_dir)
    )


def spam_model(spark: SparkSession, data_dir: str) -> spam.SpamModel:
    """Fit the same model as ``spam_corpus`` without materializing the term counts."""
    return spam.SpamModel.fit(
        spam.term_counts(cleaned_mails(spark, data_dir)),
        spam_dictionary(spark, data_dir),
    )
