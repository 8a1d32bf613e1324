import os
import time
from contextlib import suppress
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.helpers import table
from tests.odd_tables import edge_case_tables
from tonemill.operators.cleaning import StopList
from tonemill.operators.naive_bayes import NaiveBayesModel, PostClassifier
from tonemill.session import build_session
from tonemill.sources.tables import SCHEMAS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Timestamps are collected in the process time zone. The session uses a different one, which must not affect results.
    os.environ["TZ"] = "UTC"
    time.tzset()
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the data folder sf0.01.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


def _write_data_dir(folder, tables):
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return _write_data_dir(tmp_path_factory.mktemp("odd"), edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return _write_data_dir(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def run_sql():
    """Run a DuckDB statement against a data directory and return its column names and rows."""

    def run(statement, folder):
        with duckdb.connect() as connection:
            for name in SCHEMAS:
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'"
                )
            result = connection.execute(statement)
            return [column[0] for column in result.description], result.fetchall()

    return run


@pytest.fixture
def set_limit(spark):
    """Override a limit or Spark config for one test, so that small inputs use the plan meant for large ones."""
    overridden_keys = []

    def override(limit, value):
        overridden_keys.append(limit if isinstance(limit, str) else limit.key)
        spark.conf.set(overridden_keys[-1], str(value))

    yield override
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def shuffling(spark):
    """Build and collect a DataFrame, returning its rows and the total size in bytes of the new shuffle files."""
    local_dirs = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().localDirs()
    )

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir.getPath()).glob("*/shuffle_*.data")
        }

    def run(build_df):
        existing_files = list_shuffle_files()
        rows = build_df().collect()
        shuffle_bytes = 0
        for file in list_shuffle_files() - existing_files:
            with suppress(FileNotFoundError):
                shuffle_bytes += file.stat().st_size
        return rows, shuffle_bytes

    return run


@pytest.fixture(scope="session")
def stop_list(spark):
    return StopList(table(spark, "stop_words", "i the and of not no what".split()))


@pytest.fixture(scope="session")
def classifier(spark, stop_list):
    reviews = [
        (1, "good fun", "positive"),
        (2, "good plot", "positive"),
        (3, "bad plot", "negative"),
        (4, "bad dull", "negative"),
    ]
    return PostClassifier(
        NaiveBayesModel.train(table(spark, "training_reviews", reviews)), stop_list
    )
