"""CSV readers and writers for hand-labeled and scored posts."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    explode,
    expr,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from tonemill.plans.limits import WHOLE_FILE_BYTES
from tonemill.plans.projection import evaluate_once
from tonemill.plans.scratch import materialize

#: Schema of a labeled record, in CSV column order.
LABELED_SCHEMA = StructType(
    [StructField(name, StringType()) for name in ("post_id", "text", "label", "topic")]
)
SCORED_SCHEMA = "sentiment string, clean_text string"

# A quote can only open at the start of a field. An unclosed quote extends to the end of the file.
_QUOTED_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_PATTERN}"?+)?+[^,\n]*+'
_RECORD_PATTERN = rf"(?=[^\n]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_UNCLOSED_QUOTE_PATTERN = rf'\A(?:{_FIELD_PATTERN},)*+"{_QUOTED_PATTERN}\z'


def read_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV files under ``path`` as ``csv_text`` chunks of complete records, with the file path as ``file_id``.

    A small file is a single chunk. Large files are read in splits, which Spark's CSV reader does not
    support for multiline fields. Byte-order marks are stripped.
    """
    files_df = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    is_small = col("_metadata.file_size") <= WHOLE_FILE_BYTES.of(files_df)
    small_df = files_df.filter(is_small)
    large_df = spark.read.text(path, recursiveFileLookup=True).filter(~is_small)
    lines_df = large_df.selectExpr(
        "_metadata.file_path AS file_id",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS position",
        "value AS line",
    )
    # Only whole-file reads need the byte-order mark stripped; the line reader already drops it.
    chunks_df = small_df.select(
        expr("_metadata.file_path AS file_id"), regexp_replace("value", r"\A\uFEFF", "")
    )
    return chunks_df.toDF("file_id", "csv_text").union(
        _merge_multiline_records(materialize(lines_df))
    )


def _with_quote_states(lines_df: DataFrame) -> DataFrame:
    """Add each line's ending quote state (``open``) and its split's running count of complete records (``closed``).

    A split's initial quote state is unknown, so both columns are two-element arrays: element 0 assumes
    the split starts outside quotes, and element 1 assumes it starts inside.
    """
    ends_in_quotes = array(
        *(
            concat(lit(prefix), "line").rlike(_UNCLOSED_QUOTE_PATTERN).cast("int")
            for prefix in ("", '"')
        )
    )
    split_window = Window.partitionBy("file_id", "split").orderBy("position")
    # Each line sets, preserves or toggles the quote state. The state is the last value set plus later toggles, mod 2.
    return (
        lines_df.withColumn("ends", ends_in_quotes)
        .withColumn("flips", expr("count_if(ends[0] > ends[1])").over(split_window))
        .withColumn(
            "fixed",
            expr("last(if(ends[0] = ends[1], ends[0] - flips, NULL), true)").over(
                split_window
            ),
        )
        .withColumn(
            "open",
            expr(
                "transform(array(0, 1), start -> int((coalesce(fixed, start) + flips) % 2))"
            ),
        )
        .withColumn(
            "closed",
            array(
                *(
                    expr(f"count_if(open[{state}] = 0)").over(split_window)
                    for state in (0, 1)
                )
            ),
        )
    )


def _resolve_split_start_states(splits: pa.Table) -> pa.Table:
    """Compute the initial quote state and record offset of each split in a file from the preceding splits' end states."""
    start_states, in_quotes, n_records = [], 0, 0
    for split in splits.sort_by("split").to_pylist():
        start_states.append(
            {
                "file_id": split["file_id"],
                "split": split["split"],
                "inside": in_quotes,
                "records": n_records,
            }
        )
        in_quotes, n_records = (
            split["end"]["open"][in_quotes],
            n_records + split["end"]["closed"][in_quotes],
        )
    return pa.Table.from_pylist(start_states)


def _merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Concatenate the lines of each record, including records that span split boundaries."""
    states_df = _with_quote_states(lines_df)
    splits_df = states_df.groupBy("file_id", "split").agg(
        expr("max_by(struct(open, closed), position) AS end")
    )
    schema = "file_id string, split bigint, inside bigint, records bigint"
    resolved_df = states_df.join(
        splits_df.groupBy("file_id").applyInArrow(_resolve_split_start_states, schema),
        ["file_id", "split"],
    )
    by_record = resolved_df.groupBy(
        "file_id", expr("records + closed[int(inside)] + open[int(inside)]")
    )
    sorted_lines = expr("sort_array(collect_list(struct(split, position, line))).line")
    return by_record.agg(array_join(sorted_lines, "\n").alias("csv_text")).select(
        "file_id", "csv_text"
    )


def _unquote(field: Column) -> Column:
    pattern = rf'(?s)\A"({_QUOTED_PATTERN})"?(.*)'
    unescaped = replace(regexp_extract(field, pattern, 1), lit('""'), lit('"'))
    return when(
        field.startswith('"'), concat(unescaped, regexp_extract(field, pattern, 2))
    ).otherwise(field)


def csv_records(files_df: DataFrame) -> DataFrame:
    """Parse headerless CSV text into records, setting ``reason`` to ``short`` or ``unlabeled`` on invalid ones.

    Spark's CSV reader only accepts paths and cannot distinguish a missing field from an empty one.
    """
    normalized_text = regexp_replace("csv_text", r"\r\n?", "\n")
    records_df = files_df.select(
        "file_id",
        explode(regexp_extract_all(normalized_text, lit(_RECORD_PATTERN), 0)).alias(
            "record"
        ),
    )
    raw_fields = regexp_extract_all(
        concat(lit(","), "record"), lit(f",({_FIELD_PATTERN})"), 1
    )
    fields = transform(F.slice(raw_fields, 1, len(LABELED_SCHEMA)), _unquote)
    parsed_df = evaluate_once(records_df, "fields", fields).selectExpr(
        "file_id",
        "record",
        *(f"get(fields, {i}) AS {name}" for i, name in enumerate(LABELED_SCHEMA.names)),
    )
    return parsed_df.withColumn(
        "reason",
        expr(
            "CASE WHEN topic IS NULL THEN 'short' WHEN label = '' THEN 'unlabeled' END"
        ),
    )


def rejected_records(records_df: DataFrame) -> DataFrame:
    """Return the invalid rows from ``csv_records`` with their source file and rejection reason."""
    return records_df.filter("reason IS NOT NULL").select("file_id", "reason", "record")


def read_labeled_csv(files_df: DataFrame, output_path: str) -> DataFrame:
    """Load CSV files into Parquet at ``output_path`` in one pass and return the labeled posts.

    Valid records are written to the ``status=labeled`` partition and invalid ones to ``status=quarantined``.
    """
    records_df = csv_records(files_df).selectExpr(
        "* EXCEPT (record)",
        "if(reason IS NULL, NULL, record) AS record",
        "if(reason IS NULL, 'labeled', 'quarantined') AS status",
    )
    records_df.write.parquet(output_path, partitionBy="status")
    loaded_df = files_df.sparkSession.read.schema(records_df.schema).parquet(
        output_path
    )
    return loaded_df.filter("status = 'labeled'").select(
        "file_id", *LABELED_SCHEMA.names
    )


def write_scored_csv(scored_df: DataFrame, path: str) -> None:
    """Append headerless ``sentiment,clean_text`` records to a folder."""
    scored_df.select("sentiment", "clean_text").write.csv(
        path,
        mode="append",
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_scored_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``write_scored_csv``. Cleaned text has no newlines, so large files are splittable."""
    return spark.read.csv(path, SCORED_SCHEMA, escape='"').fillna("")
