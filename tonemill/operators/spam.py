"""TF-IDF over a small fixed vocabulary, and cosine similarity to a spam dictionary.

Each document's vector is stored as a short array column, so weighting and scoring need no shuffle.
The dictionary is treated as an extra document in the corpus; when it appears as a row, its id is null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import hypot, log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_remove,
    coalesce,
    col,
    expr,
    get,
    least,
    lit,
    posexplode,
    size,
    split,
    struct,
    transform,
)

from tonemill.functions.numbers import COMPARISON_DECIMALS, round_for_comparison
from tonemill.functions.vectors import dot, literal_vector, normalized_hadamard_product
from tonemill.operators.cleaning import StopList, clean_documents
from tonemill.operators.tfidf import index_terms, smoothed_idf
from tonemill.plans.joins import lookup_join
from tonemill.plans.projection import evaluate_once
from tonemill.plans.ranking import top_k
from tonemill.plans.tiling import tiled_self_join, assign_blocks


@dataclass(frozen=True)
class Vocabulary:
    """Stemmed terms in vector order. Terms in ``stopped`` keep their position but always have a count of zero."""

    terms: tuple[str, ...]
    stopped: tuple[str, ...] = ()

    def __len__(self) -> int:
        return len(self.terms)

    def as_array(self) -> Column:
        return split(lit(" ".join(self.terms)), " ")

    def term_at(self, index: Column | str) -> Column:
        return get(self.as_array(), index)

    def restrict(self, terms: Column) -> Column:
        """Filter the ``terms`` array to vocabulary terms that are not stop words."""
        return F.filter(
            terms,
            lambda term: term.isin([t for t in self.terms if t not in self.stopped]),
        )

    def counts_of(self, weights: Mapping[str, int]) -> list[int]:
        """Build a term count vector, using ``weights`` as the term frequencies."""
        return [
            0 if term in self.stopped else weights.get(term, 0) for term in self.terms
        ]


# Spam stems in vector order. Two of them are also common English stop words.
_SPAM_TERMS = "invest free click visit open attach call number money out extra offer avail pension opportun chanc"
SPAM_VOCABULARY = Vocabulary(tuple(_SPAM_TERMS.split()), stopped=("call", "out"))
#: Manually assigned term weights that can be used instead of the dictionary file.
SPAM_TERM_WEIGHTS = {**dict.fromkeys(SPAM_VOCABULARY.terms, 1), "pension": 2}


def term_counts(
    cleaned_df: DataFrame, vocabulary: Vocabulary = SPAM_VOCABULARY
) -> DataFrame:
    """Replace ``clean_text`` (from ``clean_documents``) with ``counts``, the frequency of each vocabulary term."""
    terms = coalesce(vocabulary.restrict(index_terms("clean_text")), array())
    counts = transform(
        vocabulary.as_array(),
        lambda term: size("_found") - size(array_remove("_found", term)),
    )
    counts_df = evaluate_once(cleaned_df, "_found", terms).withColumn(
        "counts", counts.cast("array<bigint>")
    )
    return counts_df.drop("clean_text", "_found")


def dictionary_counts(
    phrases: DataFrame, stop_list: StopList, vocabulary: Vocabulary = SPAM_VOCABULARY
) -> list[int]:
    """Return the term counts of the ``phrase`` column, treating all rows as a single document."""
    counts_df = term_counts(clean_documents(phrases, stop_list, "phrase"), vocabulary)
    return list(
        counts_df.selectExpr(
            *(f"coalesce(sum(counts[{i}]), 0)" for i in range(len(vocabulary)))
        ).first()
    )


def append_dictionary(counts_df: DataFrame, dictionary: Sequence[int]) -> DataFrame:
    """Append the dictionary's term counts as an extra row, with nulls in all other columns."""
    dictionary_df = counts_df.sparkSession.sql(
        f"SELECT CAST({literal_vector(dictionary)} AS array<bigint>) AS counts"
    )
    return counts_df.unionByName(dictionary_df, allowMissingColumns=True)


def _corpus_stats_columns(dictionary: Sequence[int]) -> list[Column]:
    """Build aggregates for ``n_docs`` and the document frequency array ``df``, including the dictionary."""
    frequencies = ", ".join(
        f"count_if(counts[{i}] > 0) + {int(count > 0)}"
        for i, count in enumerate(dictionary)
    )
    return [expr("count(*) + 1 AS n_docs"), expr(f"array({frequencies}) AS df")]


@dataclass(frozen=True)
class SpamModel:
    """A compact spam scoring model: the document frequency and dictionary count of each vocabulary term."""

    vocabulary: Vocabulary
    dictionary: Sequence[int]
    n_docs: int
    df: Sequence[int]

    @classmethod
    def fit(
        cls,
        counts_df: DataFrame,
        dictionary: Sequence[int],
        vocabulary: Vocabulary = SPAM_VOCABULARY,
    ) -> SpamModel:
        """Fit the model on the output of ``term_counts`` plus the dictionary."""
        return cls(
            vocabulary,
            dictionary,
            *counts_df.agg(*_corpus_stats_columns(dictionary)).first(),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SpamModel:
        rows = sorted(spark.read.parquet(path).collect(), key=lambda row: row.term_idx)
        vocabulary = Vocabulary(
            tuple(row.term for row in rows),
            tuple(row.term for row in rows if row.stopped),
        )
        return cls(
            vocabulary,
            [row.dictionary_tf for row in rows],
            rows[0].n_docs,
            [row.df for row in rows],
        )

    def save(self, spark: SparkSession, path: str) -> None:
        self.table(spark).write.parquet(path)

    @property
    def idf(self) -> list[float]:
        return [log((1 + self.n_docs) / (1 + doc_freq)) + 1 for doc_freq in self.df]

    @property
    def dictionary_vector(self) -> list[float]:
        raw_weights = [count * idf for count, idf in zip(self.dictionary, self.idf)]
        return [weight / (hypot(*raw_weights) or 1) for weight in raw_weights]

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the model as a DataFrame with one row per term."""
        indexes = spark.range(len(self.vocabulary), numPartitions=1).selectExpr(
            "int(id) AS term_idx"
        )
        terms = indexes.select(
            self.vocabulary.term_at("term_idx").alias("term"), "term_idx"
        ).selectExpr(
            "*",
            f"bigint({literal_vector(self.df)}[term_idx]) AS df",
            f"{self.n_docs}L AS n_docs",
            f"{literal_vector(self.idf)}[term_idx] AS idf",
            f"bigint({literal_vector(self.dictionary)}[term_idx]) AS dictionary_tf",
            f"{literal_vector(self.dictionary_vector)}[term_idx] AS dictionary_weight",
        )
        return terms.withColumn("stopped", col("term").isin(*self.vocabulary.stopped))

    def tfidf(self, counts_df: DataFrame) -> DataFrame:
        """Add each document's L2-normalized TF-IDF ``vector``, which is all zeros if no term matches."""
        return evaluate_once(
            counts_df,
            "vector",
            normalized_hadamard_product("counts", literal_vector(self.idf)),
        )

    def score(self, counts_df: DataFrame) -> DataFrame:
        """Add ``vector``, ``n_terms``, ``score`` (cosine with the dictionary) and ``top_term`` (top contributor)."""
        dictionary = literal_vector(self.dictionary_vector)
        contributions = expr(
            f"zip_with(vector, {dictionary}, (x, y) -> round(x * y, {COMPARISON_DECIMALS}))"
        )
        sortable_terms = transform(
            contributions,
            lambda x, i: struct(
                (-x).alias("order"), self.vocabulary.term_at(i).alias("term")
            ),
        )
        return self.tfidf(counts_df).withColumns(
            {
                "n_terms": expr("size(array_remove(counts, 0L))"),
                "score": least(
                    dot("vector", dictionary, len(self.vocabulary)), lit(1.0)
                ),
                "top_term": array_min(sortable_terms)["term"],
            }
        )

    def score_texts(self, df: DataFrame, stop_list: StopList, column: str) -> DataFrame:
        """Score raw texts from outside the corpus without updating the model."""
        return self.score(
            term_counts(clean_documents(df, stop_list, column), self.vocabulary)
        )


def to_sparse_rows(
    documents: DataFrame,
    column: str,
    name: str,
    vocabulary: Vocabulary = SPAM_VOCABULARY,
) -> DataFrame:
    """Explode the array ``column`` into one row per non-zero value (as ``name``), with ``term`` and ``term_idx``."""
    nonzero_df = documents.select(
        "*", posexplode(column).alias("term_idx", name)
    ).filter(f"{name} != 0")
    return nonzero_df.withColumn("term", vocabulary.term_at("term_idx")).drop(column)


def tfidf_wide(
    vectors: DataFrame,
    keep_columns: Sequence[str],
    vocabulary: Vocabulary = SPAM_VOCABULARY,
) -> DataFrame:
    """Select ``keep_columns``, followed by one ``w_<term>`` weight column per term."""
    return vectors.selectExpr(
        *keep_columns,
        *(f"vector[{i}] AS `w_{term}`" for i, term in enumerate(vocabulary.terms)),
    )


def folder_tfidf(counts_df: DataFrame, dictionary: Sequence[int]) -> DataFrame:
    """Compute TF-IDF vectors per ``folder_id``, treating each folder's emails plus the dictionary as one corpus."""
    folder_stats = counts_df.groupBy("folder_id").agg(
        *_corpus_stats_columns(dictionary)
    )
    idf = folder_stats.select(
        "folder_id",
        transform("df", lambda x: smoothed_idf(x, col("n_docs"))).alias("idf"),
    )
    mail_vectors = lookup_join(counts_df, idf, "folder_id").select(
        "folder_id",
        "mail_id",
        normalized_hadamard_product("counts", "idf").alias("vector"),
    )
    dictionary_vectors = idf.select(
        "folder_id",
        normalized_hadamard_product(literal_vector(dictionary), "idf").alias("vector"),
    )
    return mail_vectors.unionByName(dictionary_vectors, allowMissingColumns=True)


def cosine_matrix(
    vectors: DataFrame, vocabulary: Vocabulary = SPAM_VOCABULARY
) -> DataFrame:
    """Compute the cosine similarity of every ordered document pair per folder, including self-pairs and zeros.

    The output is inherently quadratic in the folder size, so large folders are tiled across
    tasks. For a whole corpus, use ``SpamModel.score`` or the similarity joins instead.
    """
    pairs = tiled_self_join(
        assign_blocks(vectors, ["folder_id"], "mail_id"), ["folder_id"]
    )
    cosine = dot("a.vector", "b.vector", len(vocabulary)).alias("cosine")
    return pairs.select(
        "folder_id", expr("a.mail_id AS mail_a"), expr("b.mail_id AS mail_b"), cosine
    )


def top_per_folder(scored_df: DataFrame, k: int = 3) -> DataFrame:
    """Return the ``k`` highest-scoring emails in each folder, excluding those with a zero score."""
    top_df = top_k(
        scored_df.filter("score > 0"),
        k,
        [round_for_comparison("score").desc(), "mail_id"],
        by=["folder_id"],
    )
    return top_df.select("folder_id", "rank", "mail_id", "score", "top_term")


def score_quantiles(
    scored_df: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 95, 99)
) -> DataFrame:
    """Approximate ``score`` percentiles with a mergeable sketch. The rank error is at most 0.01% of the rows."""
    fractions = literal_vector(percentile / 100 for percentile in percentiles)
    summary_df = scored_df.selectExpr(
        "count(*) AS n", f"percentile_approx(score, {fractions}, 10000) AS scores"
    )
    quantiles_df = summary_df.selectExpr("n", "posexplode(scores) AS (position, score)")
    return quantiles_df.select(
        get(lit(list(percentiles)), "position").alias("pct"), "n", "score"
    )
