"""Predefined ``(spark, data_dir)`` queries, each applying one corpus operator to a full table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tonemill.llm import inputs, quality, warc
from tonemill.llm.capture_index import build_capture_index
from tonemill.llm.decontamination import flag_contaminated
from tonemill.llm.fingerprints import IMatch
from tonemill.llm.minhash import MinHash
from tonemill.llm.near_duplicates import near_duplicate_components
from tonemill.llm.piece_lattice import PieceModel
from tonemill.llm.piece_sampling import PieceSampler
from tonemill.llm.repeated_passages import remove_repeated_passages
from tonemill.llm.sharding import with_shards
from tonemill.llm.token_counts import with_token_counts
from tonemill.llm.toxicity import fit_toxicity_model
from tonemill.plans.scratch import materialize, scratch_folder
from tonemill.plans.sizing import spread


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component, using Jaccard similarity >= 0.85 on 5-word shingles."""
    return near_duplicate_components(
        inputs.documents(spark, data_dir), MinHash(threshold=0.85)
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte count and byte-level BPE token count, and whether it exceeds 1,024 tokens."""
    with_counts = with_token_counts(
        inputs.documents(spark, data_dir),
        inputs.tokenizer_path("byte_bpe_50k.json"),
        1024,
    )
    return with_counts.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long passages that also appear in an earlier document, and return the cleaned text and removed spans."""
    return remove_repeated_passages(inputs.documents(spark, data_dir)).selectExpr(
        "doc_id",
        "text",
        "size(removed_spans) > 0 AS changed",
        "aggregate(removed_spans, 0L, (total, span) -> total + span.end - span.start) AS removed_bytes",
        "removed_spans",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC files, read them back, and return each capture with its position in the merged index."""
    path = scratch_folder(spark)
    warc.write_archive(
        spread(inputs.read_table(spark, data_dir, "pages")), path, min_revisit_bytes=0
    )
    index = build_capture_index(
        warc.read_records(warc.list_archive_files(spark, path), payloads=False)
    )
    record_cols = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    return warc.resolve_revisits(index).select(
        *record_cols, "url_key", "position", "capture_number", "n_captures"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability from a model trained without the held-out labels."""
    docs = inputs.read_table(spark, data_dir, "documents")
    labels = inputs.read_training_labels(spark, data_dir, "toxic")
    classified = fit_toxicity_model(docs, labels).classify(spread(docs), threshold=0.7)
    return classified.select(
        "doc_id", inputs.held_out().alias("held_out"), "score", "predicted"
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shards balanced by byte size, co-locating identical texts."""
    texts = inputs.read_table(spark, data_dir, "documents").selectExpr(
        "doc_id", "coalesce(text, '') AS text"
    )
    stat_exprs = (
        "bigint(octet_length(text)) + 1 AS size",
        "crc32(text) AS text_crc32",
        "xxhash64(text) AS text_hash",
    )
    doc_stats = materialize(texts.selectExpr("doc_id", *stat_exprs))
    sharded = with_shards(
        doc_stats, 8, size=col("size"), group=col("text_hash"), order=col("doc_id")
    )
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that share 11 of 13 consecutive terms with a benchmark item, and count the matching items."""
    flagged = flag_contaminated(
        inputs.documents(spark, data_dir),
        inputs.read_table(spark, data_dir, "benchmark"),
    )
    return flagged.select("doc_id", "contaminated", "n_items")


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample distinct SentencePiece segmentations of each document, with their scores and a round-trip check."""
    sampler = PieceSampler(
        PieceModel.read(inputs.tokenizer_path("piece_bpe_32k.model"))
    )
    return sampler.encode(inputs.documents(spark, data_dir))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's I-Match fingerprint, using a lexicon built from the full corpus."""
    docs = inputs.documents(spark, data_dir)
    return IMatch(docs).with_fingerprints(docs).select("doc_id", "fingerprint")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score from a ranker trained without the held-out labels."""
    docs = inputs.read_table(spark, data_dir, "documents")
    labels = inputs.read_training_labels(spark, data_dir, "quality")
    ranker = quality.fit_quality_ranker(
        docs, quality.preferences_from_labels(docs, labels)
    )
    doc_strengths = materialize(
        spread(docs).select("doc_id", ranker.strength("text").alias("strength"))
    )
    classified = quality.threshold_by_quantile(
        doc_strengths, quality.estimate_low_quality_fraction(doc_strengths, labels)
    )
    return classified.select(
        "doc_id", inputs.held_out().alias("held_out"), "score", "predicted", "strength"
    )
