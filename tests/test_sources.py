"""Tests for topics and the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from adweir.session import run_concurrently
from adweir.sources.topics import FolderTopic, KafkaTopic, open_topic
from adweir.sources.workspace import materialize, new_scratch_dir, scratch_scope
from tests.support import Crash, create_messages_df, values


def get_input_dir(df):
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_publish_is_atomic_and_idempotent(spark, tmp_path):
    topic = open_topic(spark, str(tmp_path / "topic"))
    failing_df = spark.range(0, 8, numPartitions=8).selectExpr(
        "id AS arrival_seq",
        "'k' AS message_key",
        "IF(id < 7, 'v', raise_error('lost')) AS message_value",
    )
    with pytest.raises(Exception, match="lost"):
        topic.publish(failing_df, "load")
    assert isinstance(topic, FolderTopic) and topic.read().isEmpty()

    for _ in range(2):
        topic.publish(create_messages_df(spark, ["é", ""]), "load")

    assert values(topic.read(), "message_value") == ["", "é"]


def test_open_topic_parses_kafka_uris(spark):
    assert open_topic(spark, "kafka://a:1,b:2/raw") == KafkaTopic(
        spark, "a:1,b:2", "raw"
    )
    assert open_topic(spark, "kafka://a:1/raw?partitions=12").partitions == 12
    with pytest.raises(ValueError, match="expected"):
        open_topic(spark, "kafka://a:1")


def test_scratch_data_uses_checkpoint_dir_and_is_deleted_on_scope_exit(spark):
    unscoped_dir = get_input_dir(materialize(spark.range(3)))
    with scratch_scope(spark):
        (scoped_dir,) = run_concurrently(
            spark, [lambda: get_input_dir(materialize(spark.range(3)))]
        )
        assert scoped_dir.exists()

    assert unscoped_dir.exists() and not scoped_dir.exists()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert unscoped_dir.is_relative_to(checkpoint_dir) and scoped_dir.is_relative_to(
        checkpoint_dir
    )


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_dir(
            SimpleNamespace(conf={}, sparkContext=spark_context), "anything"
        )


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    def crash():
        raise Crash

    counts = []
    with pytest.raises(Crash):
        run_concurrently(spark, [crash, lambda: counts.append(spark.range(5).count())])

    assert counts == [5]
