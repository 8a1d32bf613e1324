"""Queries for email TF-IDF vectors, spam scores and pairwise similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tonemill.jobs.spam import compare_folders
from tonemill.operators import spam
from tonemill.operators.neighbors import nearest_vectors
from tonemill.operators.similarity import SimilarityIndex, assign_campaigns
from tonemill.operators.tfidf import Corpus
from tonemill.plans.scratch import materialize, scratch_folder
from tonemill.queries import inputs
from tonemill.sources.tables import read_table, read_texts

#: Minimum cosine similarity for two emails to count as near-duplicates.
NEAR_COPY_COSINE = 0.8


def _scored_mails(spark: SparkSession, data_dir: str) -> DataFrame:
    term_counts_df, model = inputs.spam_corpus(spark, data_dir)
    return model.score(term_counts_df)


def _spam_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    term_counts_df, model = inputs.spam_corpus(spark, data_dir)
    return model.tfidf(spam.append_dictionary(term_counts_df, model.dictionary))


def _build_corpus(spark: SparkSession, data_dir: str) -> Corpus:
    return Corpus.build(
        inputs.cleaned_mails(spark, data_dir), inputs.stop_list(spark, data_dir)
    )


def spam_similarity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full cosine similarity matrix of each folder's emails and the spam dictionary, whose ID is null."""
    mails_df = read_texts(spark, data_dir, "mail_files")
    phrases_df = read_table(spark, data_dir, "spam_dictionary")
    return compare_folders(
        mails_df, phrases_df, inputs.stop_list(spark, data_dir), scratch_folder(spark)
    )


def spam_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each spam term in each email and in the dictionary."""
    term_counts_df = spam.term_counts(inputs.cleaned_mails(spark, data_dir))
    documents_df = spam.append_dictionary(
        term_counts_df, inputs.spam_dictionary(spark, data_dir)
    )
    return spam.to_sparse_rows(documents_df, "counts", "tf").select(
        "mail_id", "term", "term_idx", "tf"
    )


def spam_term_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the smoothed inverse document frequency of each spam term over the whole corpus."""
    return (
        inputs.spam_model(spark, data_dir)
        .table(spark)
        .select("term", "term_idx", "df", "n_docs", "idf")
    )


def spam_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's L2-normalized TF-IDF vector over the spam vocabulary, one row per nonzero term."""
    return spam.to_sparse_rows(
        _spam_vectors(spark, data_dir), "vector", "weight"
    ).select("mail_id", "term", "weight")


def spam_tfidf_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's spam TF-IDF vector in wide format, with one column per term."""
    return spam.tfidf_wide(_spam_vectors(spark, data_dir), ["mail_id"])


def spam_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each email by its cosine similarity to the spam dictionary."""
    return _scored_mails(spark, data_dir).select(
        "mail_id", "folder_id", "n_terms", "score"
    )


def weighted_spam_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each email by its cosine similarity to the manually weighted term list instead of the dictionary."""
    term_counts_df = materialize(
        spam.term_counts(inputs.cleaned_mails(spark, data_dir))
    )
    model = spam.SpamModel.fit(
        term_counts_df, spam.SPAM_VOCABULARY.counts_of(spam.SPAM_TERM_WEIGHTS)
    )
    return model.score(term_counts_df).select("mail_id", "score")


def top_spam_per_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three emails with the highest spam score per folder, each with its top contributing term."""
    return spam.top_per_folder(_scored_mails(spark, data_dir))


def spam_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute spam score percentiles to help choose a threshold."""
    return spam.score_quantiles(_scored_mails(spark, data_dir))


def nearest_spam_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each email's exact five nearest neighbours by spam TF-IDF vector, subject to ``NEAR_COPY_COSINE``."""
    term_counts_df, model = inputs.spam_corpus(spark, data_dir)
    vectors_df = model.tfidf(term_counts_df).withColumnRenamed("mail_id", "id")
    return nearest_vectors(
        vectors_df, k=5, min_cosine=NEAR_COPY_COSINE
    ).withColumnRenamed("id", "mail_id")


def full_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each email's L2-normalized TF-IDF vector over the full corpus vocabulary, one row per term."""
    return (
        _build_corpus(spark, data_dir)
        .weights()
        .selectExpr("id AS mail_id", "term", "tf", "weight")
    )


def similar_mail_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of near-duplicate emails in the corpus."""
    return (
        SimilarityIndex(_build_corpus(spark, data_dir))
        .similar_pairs(NEAR_COPY_COSINE)
        .toDF("mail_a", "mail_b", "cosine")
    )


def approx_nearest_mails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each email's five nearest neighbours with a cosine similarity of at least 0.5, with no false negatives."""
    neighbors_df = SimilarityIndex(_build_corpus(spark, data_dir)).nearest(
        k=5, min_cosine=0.5
    )
    return neighbors_df.selectExpr("id AS mail_id", "neighbor_id", "rank", "cosine")


def mail_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group emails into campaigns (connected components of near-duplicates) with their size, spread and spam score."""
    cleaned_df = materialize(inputs.cleaned_mails(spark, data_dir))
    term_counts_df = materialize(spam.term_counts(cleaned_df))
    scored_df = spam.SpamModel.fit(
        term_counts_df, inputs.spam_dictionary(spark, data_dir)
    ).score(term_counts_df)
    index = SimilarityIndex(Corpus.build(cleaned_df, inputs.stop_list(spark, data_dir)))
    return assign_campaigns(scored_df, index.linked_groups(NEAR_COPY_COSINE))
