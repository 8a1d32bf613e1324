"""End-to-end tests that run the CLI jobs on local files."""

import pytest

from tests.helpers import assert_rows, post, table
from tonemill.cli import main
from tonemill.streaming.dashboard import snapshot_table
from tonemill.streaming.sentiment import get_archive, ranking_table


def write_files(root, files):
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text(content)


def test_sentiment_pipeline_end_to_end(spark, odd_dir, tmp_path, capsys):
    lines = [
        post("spark is good"),
        "",
        post("spark is good"),
        post("spark is bad"),
        post("bad weather"),
    ]
    write_files(tmp_path, {"feed/capture.json": "\r\n".join(lines) + "\r\n"})
    main(
        f"train --input {odd_dir}/training_reviews.parquet --output {tmp_path}/model".split()
    )
    scoring_args = f"--input {tmp_path}/feed --model {tmp_path}/model"

    main(f"count {scoring_args}".split())
    assert "|Negative|2|0.5|1|" in capsys.readouterr().out.replace(" ", "")

    main(f"live {scoring_args} --keyword spark --output {tmp_path}/live --once".split())
    assert_rows(
        ranking_table(spark, f"{tmp_path}/live").read().select("sentiment", "n"),
        [("Positive", 2), ("Negative", 1)],
    )
    assert (
        get_archive(spark, f"{tmp_path}/live")
        .read()
        .select("line_id")
        .distinct()
        .count()
        == 3
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/live/rejected").select("raw_line", "reason"),
        [("", "malformed")],
    )

    main(
        f"produce {scoring_args} --keyword spark --output {tmp_path}/producer --once".split()
    )
    main(
        f"dashboard --input {tmp_path}/producer/labels --output {tmp_path}/chart --once".split()
    )
    assert_rows(
        snapshot_table(spark, f"{tmp_path}/chart").read(),
        [(["Positive", "Negative"], [2, 1], 0)],
    )

    table(spark, "training_reviews", [(1, "good", "negative")]).write.parquet(
        f"{tmp_path}/gloomy.parquet"
    )
    main(f"train --input {tmp_path}/gloomy.parquet --output {tmp_path}/gloomy".split())
    main(
        f"relabel --input {tmp_path}/producer/archive --model {tmp_path}/gloomy".split()
    )
    assert_rows(
        get_archive(spark, f"{tmp_path}/producer").read().select("sentiment"),
        [("Negative",)] * 3,
    )


def test_evaluate_command_reads_csv_directory(spark, odd_dir, tmp_path):
    write_files(
        tmp_path,
        {
            "csv/a.csv": '1,"great,\nreally",positive,t\n2,bad,irrelevant,t',
            "csv/b.csv": "3,good,neutral,t\n4\n",
        },
    )
    main(
        f"evaluate --input {tmp_path}/csv --lexicon {odd_dir}/polarity_lexicon.parquet --output {tmp_path}/out".split()
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out/report").select(
            "n", "accuracy", "pos_as_pos", "neu_as_pos"
        ),
        [(2, 0.5, 1, 1)],
    )


def test_spam_command_writes_cosine_similarities_and_weights(spark, tmp_path):
    write_files(
        tmp_path,
        {
            "mail/inbox/offer.txt": "Free offers",
            "mail/inbox/empty.txt": "",
            "dictionary.txt": "free\noffer\n",
        },
    )
    main(
        f"spam --input {tmp_path}/mail --dictionary {tmp_path}/dictionary.txt --output {tmp_path}/out".split()
    )
    dictionary_cosines = (
        spark.read.parquet(f"{tmp_path}/out/cosines")
        .filter("mail_b IS NULL")
        .drop("mail_b")
    )
    assert_rows(
        dictionary_cosines,
        [
            ("inbox", "offer.txt", 1.0),
            ("inbox", "empty.txt", 0.0),
            ("inbox", None, 1.0),
        ],
    )
    weights = spark.read.parquet(f"{tmp_path}/out/weights").select("mail_id", "w_free")
    assert_rows(
        weights, [("offer.txt", 0.5**0.5), ("empty.txt", 0.0), (None, 0.5**0.5)]
    )


def test_cluster_command_writes_cluster_assignments(spark, odd_dir, tmp_path):
    input_args = f"--input {odd_dir}/map_points.parquet --id point_id --coordinates x y"
    main(
        f"cluster {input_args} --clusters 2 --linkages average --output {tmp_path}".split()
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/clusters").drop("linkage"),
        [(1, 1), (2, 1), (3, 1), (4, 1), (-6, -6)],
    )


def test_query_command_runs_query_by_name(spark, odd_dir, tmp_path):
    main(f"query confusion_matrix --input {odd_dir} --output {tmp_path}/matrix".split())
    assert spark.read.parquet(f"{tmp_path}/matrix").count() == 9
    with pytest.raises(SystemExit):
        main(f"query no_such_query --input {odd_dir}".split())
