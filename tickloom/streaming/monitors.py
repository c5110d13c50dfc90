"""Jobs that monitor an unbounded tick stream using fixed-size sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by

from tickloom.catalog import job
from tickloom.functions.clock import HOUR_WINDOWS, epoch_millis, from_instant
from tickloom.functions.measures import approximate_percentiles, alias_aggregates
from tickloom.operators.cleaning import filter_valid_event_time, filter_valid_ticks
from tickloom.storage import cached
from tickloom.streaming.base import REPLAY_RUNS, StreamJob
from tickloom.streaming.feeds import Feed

_PERCENTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


class DelayPercentiles(StreamJob):
    """Percentiles of the delay from event time to arrival, in milliseconds, per arrival hour.

    The state store holds one quantile sketch per open hour. Each batch logs the hours it updated,
    so partial results are available for the current hour. In a replay, all hours stay open.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._figures = ("tick_count", "max_ms", *_PERCENTILES)
        metrics_schema = ", ".join(f"{name} bigint" for name in self._figures)
        self._revisions = self.log(
            "output", f"hour_start timestamp_ntz, {metrics_schema}"
        )

    def plan(self, feed: Feed) -> DataFrame:
        delay_ms = epoch_millis(col("arrived_at")) - epoch_millis(col("event_time"))
        metrics = {"tick_count": count("*"), "max_ms": F.max("delay")}
        metrics |= approximate_percentiles("delay", _PERCENTILES)
        return (
            feed.watermarked(
                filter_valid_event_time(feed.rows).withColumn("delay", delay_ms)
            )
            .groupBy(HOUR_WINDOWS.of("clock"))
            .agg(*alias_aggregates(metrics))
            .select(from_instant(col("window.start")).alias("hour_start"), *metrics)
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        self._revisions.write(batch_df, batch_id)

    def result(self) -> DataFrame:
        latest_metrics = {name: max_by(name, "batch_id") for name in self._figures}
        return (
            self._revisions.read()
            .groupBy("hour_start")
            .agg(*alias_aggregates(latest_metrics))
        )


class HeavyHitters(StreamJob):
    """Symbols with at least ``share`` of total volume, found with a fixed number of ``counters``.

    Uses a weighted Misra-Gries summary, merged batch by batch (Agarwal et al., "Mergeable
    Summaries", 2012). It never overestimates, and underestimates by at most the total divided by
    ``counters + 1``. A symbol is reported if it could reach ``share`` within that error bound.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        share: float = 0.02,
        counters: int = 1000,
    ) -> None:
        super().__init__(spark, folder)
        if share * (counters + 1) <= 1:
            raise ValueError(
                f"{counters} counters are too few to find a share of {share}."
            )
        self.share = share
        self.counters = counters
        schema = "symbol string, estimated_volume double, total_volume double"
        self._summaries = self.log("summary", schema)

    def plan(self, feed: Feed) -> DataFrame:
        return filter_valid_ticks(feed.rows, "volume").select("symbol", "volume")

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        estimate = col("estimated_volume")
        merged_df = (
            batch_df.unionByName(
                self._summaries.read_last_before(batch_id), allowMissingColumns=True
            )
            .groupBy("symbol")
            .agg(
                F.sum(coalesce("volume", estimate)).alias("estimated_volume"),
                F.sum("volume").alias("added"),
                F.max("total_volume").alias("total_before"),
            )
        )
        with cached(merged_df):
            subtotals = merged_df.agg(F.sum("added"), F.max("total_before")).first()
            ranked_df = merged_df.orderBy(estimate.desc(), "symbol")
            largest_evicted = ranked_df.offset(self.counters).first()
            decrement = largest_evicted.estimated_volume if largest_evicted else 0
            # Keep counters that drop to zero, because their rows also store the total volume.
            summary_df = ranked_df.limit(self.counters).select(
                "symbol",
                (estimate - decrement).alias("estimated_volume"),
                lit(float(sum(subtotal or 0 for subtotal in subtotals))).alias(
                    "total_volume"
                ),
            )
            self._summaries.write(summary_df, batch_id)

    def summary(self) -> DataFrame:
        """Return the latest summary, which is the job's entire state: at most ``counters`` rows."""
        return self._summaries.read_last()

    def result(self) -> DataFrame:
        total = col("total_volume")
        threshold = total * (self.share - 1 / (self.counters + 1))
        return self.summary().where(
            (total > 0) & (col("estimated_volume") >= threshold)
        )


@job
def stream_approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the feed's approximate p50, p95 and p99 delay and its maximum delay per hour."""
    return DelayPercentiles.in_new_folder(spark).replay(data_dir, REPLAY_RUNS)


@job
def stream_heavy_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters by traded volume without storing a total for every symbol."""
    return HeavyHitters.in_new_folder(spark).replay(data_dir, REPLAY_RUNS)
