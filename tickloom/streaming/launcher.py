"""Entry point for launching one of the three streaming analyses by number."""

import logging
import re
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.util import inheritable_thread_target

from tickloom.catalog import job
from tickloom.session import replay_batch_bytes
from tickloom.sources.broker import stream_topic
from tickloom.sources.messages import LIVE_TOPIC
from tickloom.sources.tables import stream_table, table_path
from tickloom.storage import new_run_folder
from tickloom.streaming.analyses import MovingAverageClose, TopProfit, TopRunningVolume
from tickloom.streaming.base import BATCH_INTERVAL
from tickloom.streaming.feeds import Feed

# Analysis number -> (job class, output metric column).
ANALYSES = {
    1: (MovingAverageClose, "avg_close"),
    2: (TopProfit, "profit"),
    3: (TopRunningVolume, "running_volume"),
}

_SERVERS_PATTERN = re.compile(r"[^/,\s]+:\d+(\s*,\s*[^/,\s]+:\d+)*")

_log = logging.getLogger(__name__)


def run_analysis(
    spark: SparkSession,
    source: str,
    topic: str,
    consumer_group: str,
    checkpoint_folder: str,
    analysis: int,
    *,
    batch_interval: str = BATCH_INTERVAL,
    broker_options: Mapping[str, str] | None = None,
    producer_time: bool = False,
    max_disorder: int = 1,
    follow: bool = False,
    console: bool = False,
) -> DataFrame | None:
    """Run analysis 1, 2 or 3 until its source ends or it is stopped, and return its output.

    For any other integer, return None without starting a query.

    Args:
        source: Kafka bootstrap servers as ``host:port,...``, or the path of stored broker records.
        topic: The single topic to read.
        consumer_group: Kafka consumer group. Also included in the query name.
        checkpoint_folder: Root folder for each analysis's checkpoint, output and quarantine.
        analysis: The analysis number.
        batch_interval: Trigger interval for a live source.
        broker_options: Additional options for Spark's Kafka source.
        producer_time: Use the producer timestamp as the arrival time if the broker sets none.
        max_disorder: Minutes that a window stays open after its end, for a live source.
        follow: Keep watching the path for new files instead of stopping after the existing ones.
        console: Print a report for every window.
    """
    _validate_arguments(
        analysis,
        source=source,
        topic=topic,
        consumer_group=consumer_group,
        checkpoint_folder=checkpoint_folder,
    )
    if analysis not in ANALYSES:
        _log.info("There is no analysis %d, so nothing was started.", analysis)
        return None

    job_class, _ = ANALYSES[analysis]
    folder = f"{checkpoint_folder.rstrip('/')}/analysis_{analysis}"
    analysis_job = job_class(spark, folder, topic=topic, console=console)
    query_name = f"analysis {analysis} of {topic} for {consumer_group}"
    if _SERVERS_PATTERN.fullmatch(source):
        records_df = stream_topic(
            spark, source, topic, consumer_group, broker_options, producer_time
        )
    elif follow:
        max_bytes = replay_batch_bytes(spark)
        records_df = stream_table(
            spark, source, analysis_job.table, maxBytesPerTrigger=max_bytes
        )
    else:
        return analysis_job.run(analysis_job.replay_of(source).feeds(), name=query_name)
    return analysis_job.run(
        [Feed(records_df, max_disorder).with_heartbeat()], batch_interval, query_name
    )


def _validate_arguments(analysis: int, **required_args: str) -> None:
    missing = [
        name
        for name, value in required_args.items()
        if not isinstance(value, str) or not value.strip()
    ]
    if missing:
        raise ValueError(f"Missing {', '.join(missing)}.")
    if isinstance(analysis, bool) or not isinstance(analysis, int):
        raise ValueError(f"The analysis number must be an integer, got {analysis!r}.")


@job
def run_analysis_by_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run analysis numbers 1 to 4 concurrently and union the results. Number 4 is a no-op."""
    source = table_path(data_dir, "tick_messages")
    folder = new_run_folder(spark, "analyses")

    @inheritable_thread_target(spark)
    def run_and_select_metric(analysis: int) -> DataFrame | None:
        output_df = run_analysis(
            spark, source, LIVE_TOPIC, f"tickloom-{analysis}", folder, analysis
        )
        if output_df is None:
            return None
        metric = col(ANALYSES[analysis][1]).alias("amount")
        return output_df.select(
            lit(analysis).alias("analysis"), "window_end", "symbol", metric
        )

    with ThreadPoolExecutor() as pool:
        output_dfs = [
            df for df in pool.map(run_and_select_metric, (1, 2, 3, 4)) if df is not None
        ]
    return reduce(DataFrame.unionByName, output_dfs)
