"""Corpus cleaning with stop words loaded from a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, lit

from tonemill.functions import text
from tonemill.functions.stemming import stem_words
from tonemill.plans.limits import LITERAL_WORDS
from tonemill.plans.lookup import LookupTable
from tonemill.plans.projection import evaluate_once


class StopList:
    """Stop words from a table's ``word`` column. Short lists are inlined as literals; long ones use a lookup table."""

    def __init__(self, table: DataFrame):
        self._table = table.select("word").dropna()
        limit = LITERAL_WORDS.of(table)
        first_rows = self._table.take(limit + 1)
        self._words = (
            [row.word for row in first_rows] if len(first_rows) <= limit else None
        )

    def keeping(self, words: Sequence[str]) -> StopList:
        """Return a copy of this stop list that excludes ``words``."""
        return StopList(self._table.filter(~col("word").isin(*words)))

    def remove(
        self, df: DataFrame, tokens: Column, output_col: str, also: Sequence[str] = ()
    ) -> DataFrame:
        """Add ``output_col``, holding ``tokens`` with the stop words and any words in ``also`` removed."""
        if self._words is not None:
            return evaluate_once(
                df, output_col, text.drop_stopwords(tokens, [*self._words, *also])
            )
        candidates = evaluate_once(df, output_col, text.drop_stopwords(tokens, also))
        flagged = LookupTable(self._table.distinct(), "word", lit(True)).attach(
            candidates, col(output_col), "_listed"
        )
        return flagged.withColumn(
            output_col, expr(f"filter({output_col}, (token, i) -> _listed[i] IS NULL)")
        ).drop("_listed")


def clean_for_stream(
    df: DataFrame,
    stop_list: StopList,
    column: str = "full_text",
    output_col: str = "tokens",
) -> DataFrame:
    """Add the tokens of ``text.clean_stream_text`` as the array column ``output_col``."""
    return stop_list.remove(
        df, text.stream_tokens(column), output_col, also=text.MARKERS + text.EMOTICONS
    )


def clean_for_eval(
    df: DataFrame, stop_list: StopList, column: str = "text", output_col: str = "tokens"
) -> DataFrame:
    """Add the tokens of ``text.clean_eval_text`` as the array column ``output_col``."""
    return stop_list.remove(df, text.eval_tokens(column), output_col, also=text.MARKERS)


def clean_documents(
    documents: DataFrame, stop_list: StopList, column: str = "text"
) -> DataFrame:
    """Replace ``column`` with ``clean_text``: the document with stop words removed, lowercased and stemmed.

    Stop words are removed before lowercasing, so ``The`` is kept. Stemming in place avoids shuffling
    every token twice, as a join with ``stem_corpus`` would.
    """
    filtered = stop_list.remove(documents, text.tokenize(column), "_kept")
    return filtered.withColumn(
        "clean_text", stem_words(text.lowercase(text.join_tokens("_kept")))
    ).drop(column, "_kept")


def stem_corpus(documents: DataFrame, column: str = "text") -> DataFrame:
    """Return each distinct lowercased token in the corpus with its ``stem`` and number of ``occurrences``."""
    tokens = documents.select(explode(text.tokenize(column)).alias("token"))
    word_counts = tokens.groupBy(text.lowercase("token").alias("word")).agg(
        expr("count(*) AS occurrences")
    )
    return word_counts.select("word", stem_words("word").alias("stem"), "occurrences")
