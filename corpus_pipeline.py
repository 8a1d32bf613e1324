"""Turn raw documents into token ids for training: filter, deduplicate, decontaminate and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing ``labels``
and ``benchmark``. Every stage but the last preserves its input columns, whatever their names. Null or
empty text is scored normally, never counts as a duplicate or an overlap, and encodes to zero tokens. A
row with a null id is never treated as a duplicate of a row with an id. Rows with the same id and text
are deduplicated in the near-duplicate stage. Texts are never truncated, and empty input gives empty output.

Usage: ``spark-submit corpus_pipeline.py --input DATA --output FOLDER``.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from tonemill.llm import inputs
from tonemill.llm.decontamination import drop_contaminated
from tonemill.llm.frames import temp_column_name
from tonemill.llm.minhash import MinHash
from tonemill.llm.near_duplicates import drop_near_duplicates
from tonemill.llm.piece_lattice import PieceModel
from tonemill.llm.piece_sampling import PieceSampler
from tonemill.llm.repeated_passages import remove_repeated_passages
from tonemill.llm.stages import run_resumable
from tonemill.llm.toxicity import fit_toxicity_model
from tonemill.plans.scratch import scratch_folder, scratch_scope
from tonemill.plans.sizing import spread
from tonemill.session import build_session
from tonemill.sources.folders import Folder
from tonemill.sources.tables import write_table


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents and drop documents with a toxicity probability of at least 0.7."""
    model = fit_toxicity_model(
        docs, inputs.read_training_labels(spark, sf_dir, "toxic")
    )
    return model.drop_toxic(spread(docs), threshold=0.7)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each connected component of near-duplicates (5-word shingle similarity >= 0.8)."""
    return drop_near_duplicates(docs, MinHash(threshold=0.8, shingle_words=5))


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long passages found in an earlier document, update ``n_chars``, and drop documents this leaves blank."""
    spans_col = temp_column_name()
    deduped_df = remove_repeated_passages(docs, spans=spans_col)
    has_removed_spans = size(spans_col) > 0
    if n_chars_type := dict(docs.dtypes).get("n_chars"):
        n_chars = when(has_removed_spans, length("text").cast(n_chars_type)).otherwise(
            col("n_chars")
        )
        deduped_df = deduped_df.withColumn("n_chars", n_chars)
    return deduped_df.filter(~has_removed_spans | col("text").rlike(r"\S")).drop(
        spans_col
    )


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that overlap a benchmark item."""
    return drop_contaminated(docs, inputs.read_table(spark, sf_dir, "benchmark"))


def encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample distinct SentencePiece segmentations of each document and check that each one round-trips."""
    return PieceSampler(
        PieceModel.read(inputs.tokenizer_path("piece_bpe_32k.model"))
    ).encode(spread(docs))


STAGES = [
    ("toxicity", toxicity),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("decontamination", decontamination),
    ("encoding", encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each result in the shared checkpoint directory.

    Each result is deleted once the next is written, so the directory holds at most two versions of the corpus.
    """
    docs = inputs.read_table(spark, sf_dir, "documents")
    previous_folder = None
    for name, stage in STAGES:
        folder = Folder(spark, scratch_folder(spark))
        with scratch_scope():
            docs = write_table(stage(spark, docs, sf_dir), (folder / name).path)
        if previous_folder:
            previous_folder.discard()
        previous_folder = folder
    return docs


def main() -> None:
    """Run the pipeline into a persistent folder, resuming after the last completed stage, and print stage counts."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--input",
        required=True,
        help="data folder with documents, labels and benchmark",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="folder for the stages' tables; use a new one for new input",
    )
    args = parser.parse_args()
    run_resumable(build_session(), STAGES, args.input, args.output).show(truncate=False)


if __name__ == "__main__":
    main()
