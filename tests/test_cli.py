"""End-to-end CLI tests using local files and a fake Kafka connector."""

import json
import re
import uuid
from collections import Counter
from datetime import datetime, timezone
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from chartwatch.cli import main
from chartwatch.domain import CLASS_NAMES
from chartwatch.sources.commits import KeyedTable
from chartwatch.sources.model_store import ModelStore
from tests import made_up


def run_cli(command: str) -> int:
    return main(command.split())


@pytest.fixture
def in_tmp(spark, tmp_path):
    """Return a CLI runner that replaces ``@`` with the test's temporary directory."""
    return lambda command: run_cli(command.replace("@", str(tmp_path)))


def test_pipeline_from_raw_file_to_landed_predictions(spark, in_tmp, tmp_path):
    lines = [made_up.text(n // 100, n, "  ") for n in range(600)]
    (tmp_path / "charts.data").write_text("\n".join(lines))
    serve_command = "serve --input-topic @/in --output-topic @/out --model @/model --state @/state --drain"
    for command in (
        "prepare --input @/charts.data --output @/dataset",
        "train --input @/dataset --output @/model --epochs 3",
        serve_command,
        "publish --input @/dataset/text/split=test --topic @/in",
        serve_command,
        "land --topic @/out --output @/landed --drain",
        "replay --input @/dataset/text/split=test --model @/model --output @/replay"
        " --lines-per-batch 40 --drain",
    ):
        assert in_tmp(command) == 0
    test_predictions = spark.read.parquet(
        f"{tmp_path}/model/tests/*/predictions"
    ).collect()
    landed, replayed = (
        spark.read.parquet(f"{tmp_path}/{name}/table").collect()
        for name in ("landed", "replay")
    )
    expected = sorted(CLASS_NAMES[row.prediction] for row in test_predictions)
    assert len(expected) == 60
    assert sorted(row.msg_value for row in landed) == expected
    assert sorted(row.class_name for row in replayed) == expected
    assert all(
        re.fullmatch(r"\d\d-\d\d-\d{4} \d\d:\d\d:\d\d", row.msg_key) for row in landed
    )

    confusion_counts = Counter((row.label, row.prediction) for row in test_predictions)
    confusion = spark.read.parquet(f"{tmp_path}/model/tests/*/confusion").collect()
    assert sorted(confusion) == [
        (a, b, confusion_counts[a, b]) for a in range(6) for b in range(6)
    ]
    report = spark.read.parquet(f"{tmp_path}/model/tests/*/report").collect()
    metrics = {row.class_name: row for row in report}
    assert (
        len(metrics) == 7
        and metrics["macro"].accuracy
        == sum(confusion_counts[k, k] for k in range(6)) / 60
    )
    for k, name in enumerate(CLASS_NAMES):
        n_actual, n_predicted = (
            sum(n for cell, n in confusion_counts.items() if cell[i] == k)
            for i in (0, 1)
        )
        assert metrics[name].recall_score == confusion_counts[k, k] / n_actual
        assert metrics[name].f1_score == 2 * confusion_counts[k, k] / (
            n_actual + n_predicted
        )


def test_uses_all_files_unless_range_is_specified(spark, in_tmp, tmp_path):
    for kind, content in (("features", made_up.text(4, 0, "\n")), ("labels", "4")):
        (tmp_path / "tree/train" / kind).mkdir(parents=True)
        for file_no in range(600):
            (tmp_path / f"tree/train/{kind}/{file_no}.csv").write_text(content)
    for option, expected in (("--range train=10-29", (20, 10)), ("", (600, 0))):
        assert (
            in_tmp(f"import-files --input @/tree --output @/out --strict {option}") == 0
        )
        series_df = spark.read.parquet(f"{tmp_path}/out/series")
        assert series_df.selectExpr("count(*)", "min(file_no)").first() == expected
    assert (
        in_tmp("train --input @/out --output @/model --epochs 1 --range train=0-6") == 0
    )
    assert spark.read.json(f"{tmp_path}/model/journals/*").first().n_train == 7


@pytest.mark.parametrize(
    "command",
    [
        "import-files --input {data} --output @/out",
        "refresh --input {data} --output @/out",
        "train --input {data} --output @/out --epochs 1 --units 3",
        "train-each --input {data} --output @/out --epochs 1",
        "tune --input {data} --output @/out",
        "workflow --input {data} --output @/out --epochs 1",
        "rescore --topic {inputs} --model {models} --model-id 9 --output @/out",
        "publish --input {data} --topic @/topic --receipts @/out --max-value-bytes 500",
        "repair --input-topic {inputs} --output-topic @/topic --model {models} --output @/out",
        "watch-accuracy --input {data} --model {models} --output @/out --drain",
        "serve-table --topic {inputs} --model {models} --start earliest --output @/out --drain",
        "serve-releases --topic {inputs} --model {models} --start earliest --output @/out --drain",
        "watch-classes --topic {inputs} --model {models} --output @/out --drain",
        "watch-drift --topic {inputs} --model {models} --output @/out --drain",
        "watch-abnormal --topic {results} --output @/out --drain",
        "watch-lateness --topic {inputs} --output @/out --drain",
        "watch-answers --input-topic {inputs} --output-topic {results} --output @/out --drain",
        "watch-windows --input {data} --model {models} --output @/out --drain",
        "watch-series --input {data} --model {models} --output @/out --drain",
        "query split_counts --input {data} --save-to @/out",
    ],
    ids=lambda command: command.split()[0],
)
def test_command_writes_parquet_output(in_tmp, odd_dir, tmp_path, command):
    tables = dict(
        inputs="input_messages", results="result_messages", models="saved_models"
    )
    paths = {name: f"{odd_dir}/{table}.parquet" for name, table in tables.items()}
    assert in_tmp(command.format(data=odd_dir, **paths)) == 0
    assert list((tmp_path / "out").rglob("*.parquet"))


def test_fails_fast_on_missing_input_or_model(in_tmp, tmp_path, caplog):
    assert in_tmp("publish --input @/absent.csv --topic @/in") == 1
    assert (
        in_tmp(
            "serve --input-topic @/in --output-topic @/out --model @/none --state @/s"
        )
        == 1
    )
    assert "does not exist" in caplog.text and "no usable model" in caplog.text
    assert not list(tmp_path.iterdir())


def test_learning_from_watched_files_adds_model_version(
    spark, in_tmp, odd_dir, model, tmp_path
):
    store = ModelStore(spark, f"{tmp_path}/store")
    store.save(model)
    assert in_tmp(f"watch-files --input {odd_dir} --output @/files --drain") == 0
    assert in_tmp("learn --input @/files --model @/store --state @/state --drain") == 0
    assert store.load().model_id == 2
    assert in_tmp("compact @/files/waiting") == 0
    assert not KeyedTable.open(spark, f"{tmp_path}/files/waiting").read().isEmpty()


def test_promoted_model_can_be_fine_tuned(spark, in_tmp, odd_dir, tmp_path):
    candidates_path = f"{odd_dir}/saved_models.parquet"
    assert (
        in_tmp(f"promote --input {odd_dir} --model {candidates_path} --output @/store")
        == 0
    )
    assert in_tmp(f"fine-tune --input {odd_dir} --model @/store") == 0
    promoted, tuned = ModelStore(spark, f"{tmp_path}/store").history()
    assert (tuned.model_id, tuned.normalizer) == (
        promoted.model_id + 1,
        promoted.normalizer,
    )


def test_strict_import_rejects_incomplete_range(in_tmp, odd_dir, tmp_path, caplog):
    assert in_tmp(f"import-files --input {odd_dir} --output @/out --strict") == 1
    assert "has only" in caplog.text and not list(tmp_path.iterdir())


def test_publish_reports_delivery_failure(in_tmp, tmp_path, caplog):
    (tmp_path / "feed.csv").write_text("1,2\n")
    assert in_tmp("publish --input @/feed.csv --topic @/feed.csv/topic") == 1
    assert "could not deliver" in caplog.text


def test_kafka_receives_expected_options_and_records(
    spark, in_tmp, odd_dir, tmp_path, monkeypatch
):
    capture_dir = str(tmp_path)
    sent_at = datetime(2025, 3, 9, 2, 30, tzinfo=timezone.utc)
    records = [
        (b"\xffkey", made_up.text(0, 0).encode(), 3, 70, sent_at),
        (None, b"x", 3, 71, sent_at),
    ]

    def capture(kind, payload):
        Path(capture_dir, f"{kind}-{uuid.uuid4().hex}.json").write_text(
            json.dumps(payload)
        )

    def read_captured(kind):
        return [
            json.loads(path.read_text()) for path in tmp_path.glob(f"{kind}-*.json")
        ]

    class FakeKafkaReader(SimpleDataSourceStreamReader):
        def initialOffset(self):
            return {"next": 0}

        def read(self, start):
            return iter(records[start["next"] :]), {"next": len(records)}

        def readBetweenOffsets(self, start, end):
            return iter(records[start["next"] : end["next"]])

    class FakeKafkaWriter(DataSourceWriter):
        def write(self, rows):
            for row in rows:
                capture("record", [row.key.hex(), row.value.decode()])
            return WriterCommitMessage()

    class FakeKafkaDataSource(DataSource):
        @classmethod
        def name(cls):
            return "stand_in"

        def schema(self):
            return "key BINARY, value BINARY, partition INT, offset BIGINT, timestamp TIMESTAMP"

        def simpleStreamReader(self, schema):
            capture("reader", dict(self.options))
            return FakeKafkaReader()

        def writer(self, schema, overwrite):
            capture("writer", dict(self.options))
            return FakeKafkaWriter()

    spark.dataSource.register(FakeKafkaDataSource)
    monkeypatch.setattr("chartwatch.sources.topics.KAFKA_FORMAT", "stand_in")
    # The hostname is a placeholder; nothing connects to it.
    kafka_args = (
        "--servers broker.example:9092 --topic-option kafka.client.id test --drain"
    )
    model_arg = f"--model {odd_dir}/saved_models.parquet"
    assert (
        in_tmp(
            f"serve --input-topic in --output-topic out --state @/state {model_arg} {kafka_args}"
        )
        == 0
    )
    common_options = {
        "kafka.bootstrap.servers": "broker.example:9092",
        "kafka.client.id": "test",
    }
    reader_options = common_options | {"subscribe": "in", "startingoffsets": "latest"}
    assert read_captured("reader")[0].items() >= reader_options.items()
    assert int(read_captured("reader")[0]["maxoffsetspertrigger"]) > 0
    writer_options = {
        "topic": "out",
        "kafka.acks": "all",
        "kafka.partitioner.ignore.keys": "true",
    }
    assert (
        read_captured("writer")[0].items() >= (common_options | writer_options).items()
    )
    ((key, prediction),) = read_captured("record")
    assert key == b"\xffkey".hex() and prediction in CLASS_NAMES
    rejected_row = spark.read.parquet(f"{tmp_path}/state/rejects").first()
    assert rejected_row[:6] == (
        3,
        71,
        None,
        b"x",
        sent_at.replace(tzinfo=None),
        "bad_number",
    )
