"""Date-partitioned archive of scored posts.

::

    ingest_date=D/batch=N               posts for date D appended by batch N
    ingest_date=D/batch=before-N-V      compacted data for date D before batch N and revision V
    _revised/revision=V/ingest_date=D   corrections upserted in revision V
    _latest/N                           marker for the last fully committed batch

Each folder is published with a single rename, and folder names alone determine which ones are active.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

import pyarrow as pa
from pyarrow import fs, orc, parquet
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    expr,
    lit,
    max_by,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tonemill.functions.clock import utc_date
from tonemill.plans.sizing import compute_parallelism
from tonemill.sources.appends import staged_partitions
from tonemill.sources.folders import Folder

FORMATS = ("parquet", "orc")
#: Archive record schema, excluding the ``ingest_date`` partition column.
RECORD_SCHEMA = "line_id bigint, post_id bigint, text string, sentiment string, keyword string, ingested_at timestamp"
_KEY_COLUMNS = ["ingest_date", "line_id"]
_COMPACTED_PREFIX = "batch=before-"
# Bound the stream reader's memory per file: rows per Arrow batch, and undecoded bytes buffered per column.
_READ_BATCH_ROWS = 4_096
_READ_BYTES = 1 << 16


def to_archive_records(
    scored_df: DataFrame, ingested_at: Column | None = None, also: Sequence[str] = ()
) -> DataFrame:
    """Project scored posts to the archive schema, keeping any extra columns listed in ``also``.

    ``ingested_at`` defaults to the ``received_at`` column. Pass e.g. ``current_timestamp()`` to override it.
    """
    timestamped_df = scored_df.withColumn(
        "ingested_at", col("received_at") if ingested_at is None else ingested_at
    )
    columns = (
        "line_id",
        "post_id",
        "full_text AS text",
        "sentiment",
        "keyword",
        "ingested_at",
        *also,
    )
    return timestamped_df.selectExpr(*columns).withColumn(
        "ingest_date", utc_date("ingested_at")
    )


def _resolve_active_folders(names: Iterable[str]) -> tuple[dict[str, int], int, int]:
    """Map a partition's active folders to their last batch ID. Also return the first uncompacted batch and revision."""
    batches = [name for name in names if name.startswith("batch=")]
    cutoffs = [
        tuple(map(int, name.split("-")[1:]))
        for name in batches
        if name.startswith(_COMPACTED_PREFIX)
    ]
    batch, revision = max(cutoffs, default=(0, 0))
    appended = {
        name: int(name.removeprefix("batch="))
        for name in batches
        if not name.startswith(_COMPACTED_PREFIX)
    }
    compacted = {f"{_COMPACTED_PREFIX}{batch}-{revision}": batch - 1} if cutoffs else {}
    return (
        compacted
        | {name: batch_id for name, batch_id in appended.items() if batch_id >= batch},
        batch,
        revision,
    )


@dataclass(frozen=True)
class _DatePartition:
    """The folders of one ``ingest_date`` partition and its compaction target."""

    ingested: date
    posts: list[Folder]
    corrections: list[Folder]
    superseded: list[Folder]
    compacted: Folder

    @property
    def is_compact(self) -> bool:
        return [folder.path for folder in self.posts + self.corrections] == [
            self.compacted.path
        ]

    def stored_bytes(self) -> int:
        return sum(folder.size() for folder in self.posts + self.corrections)


class Archive:
    """A Parquet or ORC table of archive records, partitioned by ingest date.

    Corrections are stored separately and merged on read until their partition is compacted, so an upsert
    writes only the changed rows. Batch IDs must be increasing, and only one job may compact at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        schema: str = RECORD_SCHEMA,
    ):
        if file_format not in FORMATS:
            raise ValueError(
                f"Unknown archive format {file_format!r}; choose from {FORMATS}."
            )
        self._spark = spark
        self._root = Folder(spark, path)
        self._format = file_format
        self._schema = schema

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch exactly once and return its stored records."""
        targets = []
        batch_df = df.withColumn("batch_id", expr(f"{batch_id}L")).hint(
            "rebalance", "ingest_date"
        )
        with staged_partitions(
            batch_df, self._root, "ingest_date", self._format
        ) as partitions:
            for partition in partitions:
                active_folders, compacted_before, _ = _resolve_active_folders(
                    (self._root / partition.name).names()
                )
                name = (
                    next(iter(active_folders))
                    if batch_id < compacted_before
                    else f"batch={batch_id}"
                )
                targets.append(self._root / partition.name / name)
                if name not in active_folders:
                    partition.publish(targets[-1])
        marker_dir = self._root / "_latest"
        if not (markers := marker_dir.names()):
            (marker_dir / str(batch_id)).make()
        elif int(markers[0]) < batch_id:
            (marker_dir / markers[0]).move_to(marker_dir / str(batch_id))
        return self._scan(targets).where(f"batch_id = {batch_id}").drop("batch_id")

    def upsert(self, df: DataFrame) -> DataFrame:
        """Atomically upsert records keyed by ``ingest_date`` and ``line_id``, and return them as stored."""
        revisions_dir = self._root / "_revised"
        target = revisions_dir / f"revision={max(self._revisions(), default=-1) + 1}"
        with staged_partitions(
            df.hint("rebalance", "ingest_date"),
            revisions_dir,
            "ingest_date",
            self._format,
        ) as staged:
            if staged:
                staged[0].parent.publish(target, [folder.name for folder in staged])
        return self._scan(
            [target / folder.name for folder in staged], corrections=True
        ).drop("batch_id", "revision")

    def read(self) -> DataFrame:
        """Return a snapshot of the archive. Later appends and upserts do not affect it; compaction invalidates it."""
        partitions = self._days().values()
        snapshot_df = self._scan(
            folder
            for part in partitions
            if not part.corrections
            for folder in part.posts
        )
        if corrections := [
            folder for part in partitions for folder in part.corrections
        ]:
            updates_df = _get_latest_records(self._scan(corrections, corrections=True))
            posts_df = self._scan(
                folder
                for part in partitions
                if part.corrections
                for folder in part.posts
            )
            snapshot_df = snapshot_df.unionByName(
                posts_df.join(updates_df, _KEY_COLUMNS, "left_anti")
            ).unionByName(updates_df)
        return snapshot_df.drop("batch_id")

    def follow(self) -> DataFrame:
        """Stream appended records using batch IDs as offsets, so compaction never duplicates or drops a record.

        A consumer fails if the folder it is reading is compacted concurrently, but resumes correctly on restart.
        """
        self._spark.dataSource.register(_ArchiveDataSource)
        reader = self._spark.readStream.format(_ArchiveDataSource.name()).schema(
            self._schema
        )
        return reader.load(uri=self._root.arrow_uri(), file_format=self._format)

    def dates(self, corrected: bool = False) -> list[date]:
        """List ingest dates in ascending order. If ``corrected``, list only those with uncompacted corrections."""
        return [
            ingest_date
            for ingest_date, part in self._days().items()
            if part.corrections or not corrected
        ]

    def file_counts(self) -> DataFrame:
        """Count post and correction files per ``ingest_date`` as ``n_files``, including superseded files."""
        counts = []
        for ingest_date, part in self._days().items():
            names = [
                name
                for folder in part.posts + part.corrections + part.superseded
                for name in folder.names()
            ]
            counts.append((ingest_date, sum(name[0] not in "._" for name in names)))
        return self._spark.createDataFrame(counts, "ingest_date date, n_files bigint")

    def compact(
        self,
        dates: Iterable[date],
        rows_per_file: int = 1_000_000,
        bytes_per_file: int | None = None,
    ) -> list[str]:
        """Compact the partitions for ``dates`` into a few files holding only the latest version of each post.

        If ``bytes_per_file`` is set, the file count is based on the stored size of the posts and corrections.
        This avoids counting rows, so the partitions are read and shuffled only once.

        Superseded folders are deleted if this application wrote them. Those written by earlier
        applications are never read again, but are left in place and their paths are returned.
        """
        target_dates = set(dates)
        pending = {
            f"ingest_date={day}": part
            for day, part in self._days().items()
            if day in target_dates and not part.is_compact
        }
        if pending:
            posts_df = self._scan(
                folder for part in pending.values() for folder in part.posts
            ).withColumn("revision", lit(-1))
            corrections_df = self._scan(
                (folder for part in pending.values() for folder in part.corrections),
                corrections=True,
            )
            versions_df = posts_df.unionByName(corrections_df)
            if bytes_per_file:
                file_counts = {
                    part.ingested: part.stored_bytes() // bytes_per_file + 1
                    for part in pending.values()
                }
                compacted_df = _get_latest_by_file_count(versions_df, file_counts)
            else:
                compacted_df = _get_latest_by_rows_per_file(versions_df, rows_per_file)
            with staged_partitions(
                compacted_df, self._root, "ingest_date", self._format
            ) as staged:
                for folder in staged:
                    folder.publish(pending[folder.name].compacted)

        superseded = [
            folder
            for day, part in self._days().items()
            if day in target_dates
            for folder in part.superseded
        ]
        orphaned_paths = [folder.path for folder in superseded if not folder.is_own]
        for folder in superseded:
            if folder.is_own:
                folder.discard()
        return orphaned_paths

    def _revisions(self) -> dict[int, Folder]:
        revisions_dir = self._root / "_revised"
        return {
            int(name.split("=")[1]): revisions_dir / name
            for name in revisions_dir.names()
            if name.startswith("revision=")
        }

    def _days(self) -> dict[date, _DatePartition]:
        all_revisions = [
            (rev, folder / name)
            for rev, folder in self._revisions().items()
            for name in folder.names()
        ]
        names = {*self._root.names(), *(folder.name for _, folder in all_revisions)}
        partitions = {}
        for partition_dir in (
            self._root / name
            for name in sorted(names)
            if name.startswith("ingest_date=")
        ):
            batch_names = [
                name for name in partition_dir.names() if name.startswith("batch=")
            ]
            active_folders, _, min_active_rev = _resolve_active_folders(batch_names)
            revisions = {
                rev: folder
                for rev, folder in all_revisions
                if folder.name == partition_dir.name
            }
            cutoff = max(active_folders.values(), default=-1) + 1, max(
                min_active_rev, max(revisions, default=-1) + 1
            )
            ingest_date = date.fromisoformat(partition_dir.name.split("=")[1])
            partitions[ingest_date] = _DatePartition(
                ingested=ingest_date,
                posts=[partition_dir / name for name in active_folders],
                corrections=[
                    folder for rev, folder in revisions.items() if rev >= min_active_rev
                ],
                superseded=[
                    partition_dir / name
                    for name in batch_names
                    if name not in active_folders
                ]
                + [folder for rev, folder in revisions.items() if rev < min_active_rev],
                compacted=partition_dir / f"{_COMPACTED_PREFIX}{cutoff[0]}-{cutoff[1]}",
            )
        return partitions

    def _scan(self, folders: Iterable[Folder], corrections: bool = False) -> DataFrame:
        schema = (
            f"{self._schema}, batch_id bigint, ingest_date date"
            + ", revision int" * corrections
        )
        base_dir = self._root / "_revised" if corrections else self._root
        reader = self._spark.read.schema(schema).format(self._format)
        paths = [folder.path for folder in folders]
        return (
            (reader.option("basePath", base_dir.path) if paths else reader)
            .load(paths)
            .drop("batch")
        )


def _get_latest_records(
    df: DataFrame, key_columns: Sequence[str] = _KEY_COLUMNS
) -> DataFrame:
    """Return the latest ``revision`` of each post, with the ``batch_id`` that appended it, if any."""
    value_columns = [
        name
        for name in df.columns
        if name not in (*key_columns, "batch_id", "revision")
    ]
    agg_exprs = max_by(struct(*value_columns), "revision").alias("newest"), F.max(
        "batch_id"
    ).alias("batch_id")
    return (
        df.groupBy(*key_columns)
        .agg(*agg_exprs)
        .select(*_KEY_COLUMNS, "newest.*", "batch_id")
    )


def _get_latest_by_rows_per_file(df: DataFrame, rows_per_file: int) -> DataFrame:
    """Return the latest revision of each post, repartitioned to about ``rows_per_file`` rows per output file."""
    latest_df = _get_latest_records(df)
    file_counts_df = latest_df.groupBy("ingest_date").agg(
        ceil(count("*") / rows_per_file).alias("_files")
    )
    joined_df = latest_df.join(broadcast(file_counts_df), "ingest_date")
    return joined_df.repartition(
        "ingest_date", pmod(xxhash64("line_id"), "_files")
    ).drop("_files")


def _get_latest_by_file_count(
    df: DataFrame, file_counts: Mapping[date, int]
) -> DataFrame:
    """Return the latest revision of each post, repartitioned into ``file_counts`` output files per date.

    The repartition also co-locates all versions of a post, so deduplication needs no second shuffle.
    """
    map_entries = ", ".join(
        f"DATE '{ingest_date}', {n_files}"
        for ingest_date, n_files in file_counts.items()
    )
    bucketed_df = df.withColumn(
        "_file", expr(f"pmod(xxhash64(line_id), map({map_entries})[ingest_date])")
    )
    n_partitions = max(compute_parallelism(df.sparkSession), sum(file_counts.values()))
    return _get_latest_records(
        bucketed_df.repartition(n_partitions, "ingest_date", "_file"),
        [*_KEY_COLUMNS, "_file"],
    )


class _ArchiveDataSource(DataSource):
    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _ArchiveStreamReader(
            self.options["uri"], self.options["file_format"], to_arrow_schema(schema)
        )


@dataclass(frozen=True)
class _ArchiveStreamReader(DataSourceStreamReader):
    """Stream reader that polls the ``_latest`` marker and lists date partitions only when there are new batches."""

    uri: str
    file_format: str
    schema: pa.Schema

    def _names(self, folder: str) -> list[str]:
        file_system, root = fs.FileSystem.from_uri(self.uri)
        entries = file_system.get_file_info(
            fs.FileSelector(f"{root}/{folder}", allow_not_found=True)
        )
        return [entry.base_name for entry in entries if entry.base_name[0] not in "._"]

    def initialOffset(self) -> dict:
        return {"batch": -1}

    def latestOffset(self) -> dict:
        return {"batch": max(map(int, self._names("_latest")), default=-1)}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [
            InputPartition(
                (f"{partition_dir}/{folder}/{file}", start["batch"], end["batch"])
            )
            for partition_dir in self._names("")
            for folder, last_batch in _resolve_active_folders(
                self._names(partition_dir)
            )[0].items()
            if last_batch > start["batch"]
            for file in self._names(f"{partition_dir}/{folder}")
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        file_path, start_offset, end_offset = partition.value
        file_system, root = fs.FileSystem.from_uri(self.uri)
        with file_system.open_input_file(f"{root}/{file_path}") as source:
            for record_batch in self._decoded(source, [*self.schema.names, "batch_id"]):
                batch_ids = record_batch["batch_id"].fill_null(start_offset).to_numpy()
                if (
                    in_range := (batch_ids > start_offset) & (batch_ids <= end_offset)
                ).any():
                    yield record_batch.select(self.schema.names).filter(in_range).cast(
                        self.schema
                    )

    def _decoded(
        self, source: pa.NativeFile, columns: list[str]
    ) -> Iterator[pa.RecordBatch]:
        """Lazily decode a file into record batches. An Arrow dataset scan would read ahead of the consumer."""
        if self.file_format == "parquet":
            file = parquet.ParquetFile(
                source, buffer_size=_READ_BYTES, pre_buffer=False
            )
            yield from file.iter_batches(
                _READ_BATCH_ROWS, columns=columns, use_threads=False
            )
        else:
            file = orc.ORCFile(source)
            for stripe in range(file.nstripes):
                yield from pa.table(file.read_stripe(stripe, columns)).to_batches(
                    _READ_BATCH_ROWS
                )
