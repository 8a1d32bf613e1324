"""TF-IDF over an unbounded vocabulary built from the corpus."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    log,
)

from tonemill.functions.text import extract_alphanumeric_tokens
from tonemill.operators.cleaning import StopList
from tonemill.plans.joins import salted_join
from tonemill.plans.limits import BROADCAST_BYTES
from tonemill.plans.scratch import materialize_and_count, materialize_with_row_ids
from tonemill.plans.sizing import ROW_BYTES_SQL, compute_parallelism

#: Sentinel term added to every document, so its document frequency is the corpus size. Real terms are never empty.
ALL_DOCUMENTS_TERM = ""


def index_terms(clean_text: Column | str) -> Column:
    """Tokenize cleaned text into terms of two or more word characters."""
    return extract_alphanumeric_tokens(clean_text, min_length=2)


def smoothed_idf(doc_freq: Column, n_docs: Column) -> Column:
    """Compute the smoothed inverse document frequency, which is at least 1. MLlib's ``IDF`` omits the final ``+ 1``."""
    return log((n_docs + 1) / (doc_freq + 1)) + 1


def document_terms(
    cleaned_df: DataFrame, stop_list: StopList, id_column: str = "mail_id"
) -> DataFrame:
    """Extract ``id`` and ``terms`` from the output of ``clean_documents``, also dropping stems that are stop words."""
    filtered_df = stop_list.remove(cleaned_df, index_terms("clean_text"), "terms")
    return filtered_df.select(
        col(id_column).alias("id"), expr("coalesce(terms, array()) AS terms")
    )


def document_frequencies(documents: DataFrame) -> DataFrame:
    """Count the documents containing each term, including ``ALL_DOCUMENTS_TERM``. Counts are additive across batches."""
    terms = documents.select(
        explode(array_append(array_distinct("terms"), ALL_DOCUMENTS_TERM)).alias("term")
    )
    return terms.groupBy("term").agg(expr("count(*) AS df"))


def idf(frequencies: DataFrame) -> DataFrame:
    """Return ``term``, ``df``, ``n_docs`` and ``idf`` from the output of ``document_frequencies``."""
    is_total = col("term") == ALL_DOCUMENTS_TERM
    n_docs = frequencies.filter(is_total).agg(F.sum("df")).scalar()
    terms = frequencies.filter(~is_total).select("term", "df", n_docs.alias("n_docs"))
    return terms.withColumn("idf", smoothed_idf(col("df"), col("n_docs")))


@dataclass(frozen=True)
class Corpus:
    """Tokenized documents and the corpus statistics needed for TF-IDF weighting."""

    documents: DataFrame
    n_docs: int
    vocabulary: DataFrame

    @classmethod
    def build(
        cls, cleaned_df: DataFrame, stop_list: StopList, id_column: str = "mail_id"
    ) -> Corpus:
        """Build a corpus from the output of ``clean_documents``, evaluating the input only once."""
        terms, n_docs = materialize_and_count(
            document_terms(cleaned_df, stop_list, id_column)
        )
        return cls(
            terms,
            n_docs,
            materialize_with_row_ids(document_frequencies(terms), "term_id"),
        )

    def weights(self) -> DataFrame:
        """Return one row per document and term with ``tf``, ``df`` and the L2-normalized TF-IDF ``weight``.

        ``rest`` is the suffix norm: the L2 norm of the vector from that term onward, with terms ordered rarest first.
        """
        # Repartition before exploding so the aggregation and both windows reuse the same partitioning.
        by_document = self.documents.repartition(
            compute_parallelism(self.documents.sparkSession), "id"
        )
        occurrences = by_document.selectExpr("id", "explode(terms) AS term")
        counts = self._with_vocabulary(
            occurrences.groupBy("id", "term").agg(expr("count(*) AS tf"))
        )
        raw_weights = counts.withColumn(
            "raw", col("tf") * smoothed_idf(col("df"), lit(self.n_docs))
        )

        frequency_window = Window.partitionBy("id").orderBy(desc("df"), desc("term_id"))
        sum_of_squares = expr("sum(raw * raw)")
        squared_norms = raw_weights.withColumns(
            {
                "so_far": sum_of_squares.over(
                    frequency_window.rowsBetween(Window.unboundedPreceding, 0)
                ),
                "total": sum_of_squares.over(
                    frequency_window.rowsBetween(
                        Window.unboundedPreceding, Window.unboundedFollowing
                    )
                ),
            }
        )
        return squared_norms.selectExpr(
            "id",
            "term",
            "term_id",
            "tf",
            "df",
            "raw / sqrt(total) AS weight",
            "sqrt(so_far / total) AS rest",
        )

    def _with_vocabulary(self, counts: DataFrame) -> DataFrame:
        """Add ``term_id`` and ``df`` to ``counts``, preserving its partitioning by ``id``.

        The vocabulary may be too large to broadcast, but common terms cover most rows, so only rare terms are shuffled.
        """
        min_doc_freq = self._least_broadcast_df()
        if not min_doc_freq:
            return counts.join(broadcast(self.vocabulary), "term")
        common = broadcast(self.vocabulary.filter(f"df >= {min_doc_freq}"))
        unmatched_df = counts.join(common, "term", "left_anti")
        rare = salted_join(
            unmatched_df,
            self.vocabulary.filter(f"df < {min_doc_freq}"),
            ["term"],
            "inner",
            rows="df",
        )
        return counts.join(common, "term").unionByName(
            rare.repartition(compute_parallelism(counts.sparkSession), "id")
        )

    def _least_broadcast_df(self) -> int:
        """Return the smallest power-of-two minimum ``df`` whose terms fit the broadcast limit, or 0 if all terms fit."""
        term_sizes = self.vocabulary.selectExpr(
            "length(bin(df)) AS bits", f"{ROW_BYTES_SQL} AS bytes"
        )
        remaining_bytes = BROADCAST_BYTES.of(term_sizes)
        for bits, size in sorted(
            term_sizes.groupBy("bits").sum("bytes").collect(), reverse=True
        ):
            if (remaining_bytes := remaining_bytes - size) < 0:
                return 1 << bits
        return 0
