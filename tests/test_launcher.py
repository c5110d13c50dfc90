"""Test the entry point, Kafka source and CLI. Hosts and consumer groups are placeholders."""

import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql.functions import col, localtimestamp, when
from pyspark.sql.streaming import DataStreamReader

from tests.compare import assert_matches_sql, assert_same_rows
from tests.inbox import FileStreamHarness
from tests.rows import at_minute, message, write_file
from tickloom import cli
from tickloom.catalog import all_jobs
from tickloom.sources.broker import LOG_APPEND_TIME, kafka_to_messages
from tickloom.streaming.analyses import TopProfit
from tickloom.streaming.launcher import run_analysis

KAFKA_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
    "timestampType int"
)
ARGUMENTS = {
    "source": "first.invalid:9092,second.invalid:9092",
    "topic": "prices",
    "consumer_group": "desk",
    "checkpoint_folder": "unused",
    "analysis": 2,
}


@pytest.mark.parametrize(
    "change",
    [{name: value} for name in ARGUMENTS for value in (None, " ")]
    + [{"analysis": value} for value in ("2", 2.0, True)],
)
def test_rejects_invalid_arguments_before_using_spark(change):
    with pytest.raises(ValueError):
        run_analysis(None, **ARGUMENTS | change)


@pytest.mark.parametrize("number", [-1, 0, 4])
def test_unknown_analysis_number_is_noop(number):
    assert run_analysis(None, **ARGUMENTS | {"analysis": number}) is None


def test_passes_topic_and_consumer_group_to_kafka_reader(spark, tmp_path, monkeypatch):
    empty_stream_df = spark.readStream.schema(KAFKA_SCHEMA).parquet(str(tmp_path))
    reader_options, run_args = {}, {}

    def fake_load(reader, **kwargs):
        reader_options.update(kwargs)
        return empty_stream_df

    def fake_run(job, feeds, batch_interval, name):
        run_args.update(
            topic=job.topic, bounded=feeds[0].bounded, batch_interval=batch_interval
        )

    monkeypatch.setattr(DataStreamReader, "load", fake_load)
    monkeypatch.setattr(TopProfit, "run", fake_run)
    broker_options = {"minPartitions": "40", "maxOffsetsPerTrigger": "10"}
    run_analysis(spark, **ARGUMENTS, broker_options=broker_options)
    assert reader_options == {
        "format": "kafka",
        "kafka.bootstrap.servers": ARGUMENTS["source"],
        "subscribe": "prices",
        "kafka.group.id": "desk",
        "startingOffsets": "latest",
        **broker_options,
    }
    assert run_args == {
        "topic": "prices",
        "bounded": False,
        "batch_interval": "1 minute",
    }


def test_arrival_time_uses_kafka_timestamp_only_for_log_append_time(spark):
    timestamp = at_minute(0).replace(tzinfo=UTC)
    rows = [
        (b"k", "ß".encode(), "t", 3, 7, timestamp, ts_type)
        for ts_type in (LOG_APPEND_TIME, 0)
    ]
    append_time_row, create_time_row = kafka_to_messages(
        spark.createDataFrame(rows, KAFKA_SCHEMA)
    ).collect()
    assert append_time_row == (7, "t", 3, at_minute(0), "k", "ß")
    now = datetime.now(UTC).replace(tzinfo=None)
    assert abs(create_time_row.arrived_at - now) < timedelta(minutes=1)


def test_producer_time_preserves_past_and_clamps_future_timestamps(spark):
    now = datetime.now(UTC)
    timestamps = [at_minute(0).replace(tzinfo=UTC), now + timedelta(days=9)]
    df = spark.createDataFrame(
        [(b"", b"", "t", 0, 0, ts, 0) for ts in timestamps], KAFKA_SCHEMA
    )
    past, future = (
        row.arrived_at for row in kafka_to_messages(df, producer_time=True).collect()
    )
    assert past == at_minute(0) and abs(future - now.replace(tzinfo=None)) < timedelta(
        minutes=1
    )


def test_heartbeat_closes_windows_only_after_backlog_is_consumed(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, TopProfit)
    feed = harness.feed()
    heartbeat = {"arrived_at": None}
    wall_clock = when(col("arrived_at").isNull(), localtimestamp())
    feed = replace(feed, rows=feed.rows.withColumn("wall_clock", wall_clock))
    harness.add([message(1, "AAA"), heartbeat])
    assert harness.job.run([feed]).isEmpty()
    harness.add([heartbeat])
    assert harness.job.run([feed]).count() == 2


def test_follow_mode_emits_volume_reports_while_source_is_idle(spark, tmp_path, capsys):
    arrived_at = datetime.now(UTC).replace(tzinfo=None) - timedelta(minutes=35)
    record = message(0, "AAA", volume=2.0, arrived_at=arrived_at)
    write_file(tmp_path / "inbox/0.parquet", "tick_messages", [record])
    args = (spark, str(tmp_path / "inbox"), "quotes", "desk", str(tmp_path), 3)
    stdout, deadline = "", time.monotonic() + 120
    with ThreadPoolExecutor() as pool:
        pool.submit(
            run_analysis, *args, batch_interval="1 second", follow=True, console=True
        )
        while stdout.count("AAA --> 2.0") < 3 and time.monotonic() < deadline:
            time.sleep(0.2)
            stdout += capsys.readouterr().out
        for query in spark.streams.active:
            query.stop()
    assert stdout.count("AAA --> 2.0") >= 3


def test_heartbeat_closes_windows_on_idle_unbounded_feed(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, TopProfit)
    harness.add([message(1, "AAA", 1.0, 3.0)])
    query = harness.job.start(
        harness.feed(bounded=False).with_heartbeat(), "500 milliseconds"
    )
    deadline = time.monotonic() + 120
    try:
        while (
            not list(tmp_path.glob("job/output/day=*")) and time.monotonic() < deadline
        ):
            query.awaitTermination(0.2)
        assert query.isActive
    finally:
        query.stop()
    result_df = harness.job.result().select("window_end", "symbol", "profit")
    assert_same_rows(
        result_df, [(at_minute(5), "AAA", 2.0), (at_minute(10), "AAA", 2.0)]
    )


def test_cli_analyses_use_separate_checkpoint_and_output_dirs(spark, tmp_path, capsys):
    records = [
        message(1, "AAA", 1.0, 3.0, -4.0, topic="prices"),
        message(1, "BBB", 1.0, 9.0, 9.0),
    ]
    source = write_file(tmp_path / "records.parquet", "tick_messages", records)
    for analysis in "234":
        cli.main(
            ["analysis", source, "prices", "desk", str(tmp_path / "runs"), analysis]
        )
    stdout = capsys.readouterr().out
    assert (
        "Top Cryptocurrency to buy:\nAAA Profit: 2.0\n" in stdout
        and "AAA --> 4.0" in stdout
    )
    assert "BBB" not in stdout
    for subdir in ("checkpoint", "output"):
        analysis_dirs = sorted(
            path.parent.name for path in tmp_path.glob(f"runs/*/{subdir}")
        )
        assert analysis_dirs == ["analysis_2", "analysis_3"]
    assert not spark.streams.active


@pytest.mark.parametrize(
    "line",
    [
        "",
        "analysis host.invalid:9092 prices desk folder",
        "analysis host.invalid:9092 prices desk folder two",
        "analysis host.invalid:9092 prices desk folder 2 --broker-option earliest",
        "run no_such_job folder",
    ],
)
def test_cli_rejects_invalid_arguments(monkeypatch, line):
    monkeypatch.setattr(cli, "build_session", lambda: pytest.fail("Spark was started."))
    with pytest.raises(SystemExit, match="2"):
        cli.main(line.split())


def test_cli_run_writes_job_output(spark, awkward_market, tmp_path):
    output_path = str(tmp_path / "winners")
    cli.main(["run", "sliding_top_profit", awkward_market, "--output", output_path])
    assert_matches_sql(
        spark.read.parquet(output_path), "sliding_top_profit", awkward_market
    )


def test_cli_lists_all_jobs_with_descriptions(capsys):
    cli.main(["list"])
    listed_jobs = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(listed_jobs) == list(all_jobs())
