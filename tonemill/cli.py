"""Command-line interface: ``python -m tonemill <job> ...``.

An input whose path ends in ``.parquet`` is read as a table with its declared schema. Any other input
is read as text files: JSON lines, CSV, documents or a word list, depending on the job.
"""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tonemill.jobs.clustering import cluster_table
from tonemill.jobs.evaluation import evaluate_corpus
from tonemill.jobs.feed import (
    compact_closed_partitions,
    count_sentiments,
    relabel_records,
    upsert_rescored_records,
    audit_capture_lines,
)
from tonemill.jobs.spam import compare_folders
from tonemill.operators.cleaning import StopList
from tonemill.operators.clustering.linkage import LINKAGES
from tonemill.operators.counts import explode_snapshots, split_lines
from tonemill.operators.lexicon import Lexicon
from tonemill.operators.naive_bayes import NaiveBayesModel, PostClassifier
from tonemill.plans.sizing import spread
from tonemill.queries import clusters, evaluation, feed, mail, sentiment, streams, text
from tonemill.session import build_session
from tonemill.sources.archive import FORMATS, Archive
from tonemill.sources.csv_files import read_csv_files
from tonemill.sources.documents import read_documents
from tonemill.sources.lines import read_label_stream, read_posts, read_word_list
from tonemill.sources.tables import SCHEMAS, stream_parquet, write_table
from tonemill.streaming.dashboard import snapshot_table, start_top_labels
from tonemill.streaming.deletions import (
    PURGE_INTERVAL,
    read_counts_excluding_deleted,
    start_purging,
)
from tonemill.streaming.runner import DEFAULT_TRIGGER_INTERVAL, TRIGGER_AVAILABLE_NOW
from tonemill.streaming.sentiment import (
    get_archive,
    ranking_table,
    start_live_sentiment,
    start_producer,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of ``tonemill.queries``, keyed by name."""
    return {
        name: function
        for module in (feed, text, sentiment, evaluation, mail, clusters, streams)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _is_parquet_path(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    return spread(spark.read.schema(SCHEMAS[table_name]).parquet(path))


def _load_word_list(
    spark: SparkSession, path: str, table_name: str, column: str
) -> DataFrame:
    return (
        _table(spark, path, table_name)
        if _is_parquet_path(path)
        else read_word_list(spark, path, column)
    )


def _load_stop_list(spark: SparkSession, args: Namespace) -> StopList:
    if args.stop_words:
        return StopList(_load_word_list(spark, args.stop_words, "stop_words", "word"))
    default_stop_words = [
        (word,) for word in StopWordsRemover.loadDefaultStopWords("english")
    ]
    return StopList(spark.createDataFrame(default_stop_words, SCHEMAS["stop_words"]))


def _load_classifier(spark: SparkSession, args: Namespace) -> PostClassifier:
    return PostClassifier(
        NaiveBayesModel.load(spark, args.model), _load_stop_list(spark, args)
    )


def _read_feed_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    if _is_parquet_path(args.input):
        return stream_parquet(spark, args.input, SCHEMAS["feed_lines"])
    if not args.keyword:
        raise SystemExit("JSON lines need the --keyword that they were captured for.")
    return read_posts(spark, args.input, args.keyword, streaming=True)


def train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train the sentiment model on a table of labelled reviews and save it."""
    model = NaiveBayesModel.train(_table(spark, args.input, "training_reviews"))
    model.save(args.output)
    return model.informative_terms(10)


def count(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count the English posts of a stored feed by sentiment."""
    lines_df = (
        _table(spark, args.input, "feed_lines")
        if _is_parquet_path(args.input)
        else read_posts(spark, args.input)
    )
    return count_sentiments(lines_df, _load_classifier(spark, args))


def live(spark: SparkSession, args: Namespace) -> DataFrame:
    """Stream a feed, archive the scored posts and publish running sentiment counts per keyword."""
    lines_df = _read_feed_stream(spark, args)
    start_live_sentiment(
        lines_df, _load_classifier(spark, args), args.output, args.interval, args.format
    ).awaitTermination()
    return ranking_table(spark, args.output).read()


def produce(spark: SparkSession, args: Namespace) -> DataFrame:
    """Stream a feed, archive the scored posts and write their labels as lines."""
    lines_df = _read_feed_stream(spark, args)
    start_producer(
        lines_df, _load_classifier(spark, args), args.output, args.interval, args.format
    ).awaitTermination()
    return get_archive(spark, args.output, args.format).read()


def relabel(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rescore archived posts with another model and upsert the new labels."""
    archive = Archive(spark, args.input, args.format)
    records_df = archive.read().filter(col("ingest_date") >= args.since)
    report_df = upsert_rescored_records(
        archive, relabel_records(records_df, _load_classifier(spark, args))
    )
    return report_df.groupBy("outcome", "previous_sentiment", "sentiment").count()


def compact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge corrections into an archive's closed partitions and compact their files. Prints the folders to delete."""
    partitions_df, superseded_paths = compact_closed_partitions(
        Archive(spark, args.input, args.format), args.first_open
    )
    for path in superseded_paths:
        print("superseded:", path)
    return partitions_df


def purge(spark: SparkSession, args: Namespace) -> DataFrame:
    """Stream a feed, archive and count the scored posts, and purge those referenced by delete notices."""
    start_purging(
        _read_feed_stream(spark, args),
        _load_classifier(spark, args),
        args.output,
        args.interval,
    ).awaitTermination()
    return read_counts_excluding_deleted(spark, args.output)


def trace(spark: SparkSession, args: Namespace) -> DataFrame:
    """Record the parse outcome of every line in the capture files and quarantine the rejected lines."""
    return (
        audit_capture_lines(spark, args.input, args.output).groupBy("outcome").count()
    )


def dashboard(spark: SparkSession, args: Namespace) -> DataFrame:
    """Stream label lines and publish the ten most frequent labels after each micro-batch."""
    if _is_parquet_path(args.input):
        lines_df = stream_parquet(spark, args.input, SCHEMAS["label_lines"])
    else:
        lines_df = read_label_stream(spark, path=args.input)
    start_top_labels(
        split_lines(lines_df), args.output, args.interval
    ).awaitTermination()
    return explode_snapshots(snapshot_table(spark, args.output).read())


def evaluate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Evaluate the lexicon classifier on CSV files of hand-labelled posts."""
    files_df = (
        _table(spark, args.input, "corpus_files")
        if _is_parquet_path(args.input)
        else read_csv_files(spark, args.input)
    )
    lexicon = Lexicon(_table(spark, args.lexicon, "polarity_lexicon"))
    return evaluate_corpus(files_df, lexicon, _load_stop_list(spark, args), args.output)


def spam(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compare the documents of each folder with one another and with a spam dictionary."""
    if _is_parquet_path(args.input):
        mails_df = _table(spark, args.input, "mail_files")
    else:
        mails_df = read_documents(spark, args.input).toDF(
            "folder_id", "mail_id", "text"
        )
    phrases_df = _load_word_list(spark, args.dictionary, "spam_dictionary", "phrase")
    return compare_folders(
        mails_df, phrases_df, _load_stop_list(spark, args), args.output
    )


def cluster(spark: SparkSession, args: Namespace) -> DataFrame:
    """Cluster the points of a Parquet table and save the dendrograms."""
    points_df = spark.read.parquet(args.input)
    return cluster_table(
        points_df,
        args.id,
        args.coordinates,
        args.output,
        args.group,
        args.clusters,
        args.linkages,
    )


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query over a data folder."""
    result_df = discover_queries()[args.name](spark, args.input)
    return write_table(result_df, args.output) if args.output else result_df


def _build_streaming_parser(default_interval: str) -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument(
        "--interval",
        default=default_interval,
        help="time between batches (default: %(default)s)",
    )
    parser.add_argument(
        "--once",
        dest="interval",
        action="store_const",
        const=TRIGGER_AVAILABLE_NOW,
        help="stop after the waiting input",
    )
    return parser


def _build_parser() -> ArgumentParser:
    output_opts, stop_word_opts, model_opts, archive_opts, keyword_opts = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    output_opts.add_argument(
        "--output",
        required=True,
        help="folder for the results; a stream resumes from it",
    )
    stop_word_opts.add_argument(
        "--stop-words",
        help="table or text file of stop words (default: Spark's English list)",
    )
    model_opts.add_argument(
        "--model", required=True, help="folder written by the train job"
    )
    keyword_opts.add_argument(
        "--keyword", help="track expression that the JSON lines were captured for"
    )
    archive_opts.add_argument(
        "--format",
        choices=FORMATS,
        default=FORMATS[0],
        help="file format of the archive",
    )
    streaming_opts = _build_streaming_parser(DEFAULT_TRIGGER_INTERVAL)

    parser = ArgumentParser(prog="tonemill", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_job(
        handler: Callable[[SparkSession, Namespace], DataFrame],
        *parents: ArgumentParser,
    ) -> ArgumentParser:
        job_parser = subparsers.add_parser(
            handler.__name__,
            parents=parents,
            help=handler.__doc__,
            description=handler.__doc__,
        )
        job_parser.add_argument("--input", required=True, help="input table or folder")
        job_parser.set_defaults(run=handler)
        return job_parser

    add_job(train, output_opts)
    add_job(count, stop_word_opts, model_opts)
    add_job(
        live,
        output_opts,
        stop_word_opts,
        model_opts,
        keyword_opts,
        streaming_opts,
        archive_opts,
    )
    add_job(
        produce,
        output_opts,
        stop_word_opts,
        model_opts,
        keyword_opts,
        streaming_opts,
        archive_opts,
    )
    add_job(
        purge,
        output_opts,
        stop_word_opts,
        model_opts,
        keyword_opts,
        _build_streaming_parser(PURGE_INTERVAL),
    )
    add_job(trace, output_opts)
    add_job(dashboard, output_opts, streaming_opts)
    add_job(evaluate, output_opts, stop_word_opts).add_argument(
        "--lexicon", required=True, help="table of word polarities"
    )
    add_job(spam, output_opts, stop_word_opts).add_argument(
        "--dictionary", required=True, help="table or text file of phrases"
    )

    add_job(compact, archive_opts).add_argument(
        "--first-open",
        type=date.fromisoformat,
        help="first ingest date to leave alone (default: the newest)",
    )
    relabel_parser = add_job(relabel, stop_word_opts, model_opts, archive_opts)
    relabel_parser.add_argument(
        "--since",
        type=date.fromisoformat,
        default="1970-01-01",
        help="first ingest date to change",
    )

    cluster_parser = add_job(cluster, output_opts)
    cluster_parser.add_argument(
        "--id", required=True, help="column of unique whole-number ids"
    )
    cluster_parser.add_argument(
        "--coordinates",
        nargs="+",
        required=True,
        help="one numeric column per dimension",
    )
    cluster_parser.add_argument(
        "--group", help="column whose values are clustered separately"
    )
    cluster_parser.add_argument(
        "--clusters",
        type=int,
        default=3,
        help="clusters per group (default: %(default)s)",
    )
    cluster_parser.add_argument(
        "--linkages", nargs="+", choices=LINKAGES, default=LINKAGES
    )

    query_parser = add_job(query)
    query_parser.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query_parser.add_argument("--output", help="new folder for the whole result")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print the first rows of its result."""
    args = _build_parser().parse_args(argv)
    args.run(SparkSession.getActiveSession() or build_session(args.master), args).show(
        truncate=60
    )
