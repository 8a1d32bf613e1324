"""TF-IDF cosine similarity of each folder's mails to one another and to the spam dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tonemill.operators import spam
from tonemill.operators.cleaning import StopList, clean_documents
from tonemill.plans.scratch import materialize
from tonemill.sources.tables import write_table


def compare_folders(
    mails_df: DataFrame, phrases_df: DataFrame, stop_list: StopList, output_path: str
) -> DataFrame:
    """Compute TF-IDF weights and cosine similarities, treating each folder plus the dictionary as one corpus.

    Writes ``weights`` and ``cosines`` under ``output_path`` and returns the latter. ``mails_df`` has
    ``folder_id``, ``mail_id`` and ``text``; ``phrases_df`` has one ``phrase`` per dictionary line.
    """
    term_counts_df = materialize(
        spam.term_counts(
            clean_documents(mails_df.select("folder_id", "mail_id", "text"), stop_list)
        )
    )
    tfidf_df = materialize(
        spam.folder_tfidf(term_counts_df, spam.dictionary_counts(phrases_df, stop_list))
    )
    write_table(
        spam.tfidf_wide(tfidf_df, ["folder_id", "mail_id"]), f"{output_path}/weights"
    )
    return write_table(spam.cosine_matrix(tfidf_df), f"{output_path}/cosines")
