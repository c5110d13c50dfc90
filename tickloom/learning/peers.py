"""Clustering of symbols into peer groups with similar trading behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, get, lit, log, log1p

from tickloom.catalog import job
from tickloom.learning.scaling import with_standardised_features
from tickloom.operators.cleaning import filter_valid_ticks
from tickloom.operators.medians import middle_values
from tickloom.sources.tables import read_ticks
from tickloom.storage import materialize

FEATURES = ("activity", "trade_size", "movement")


def build_symbol_profiles(records: DataFrame, min_ticks: int = 20) -> DataFrame:
    """Compute trading features for each symbol with at least ``min_ticks`` valid ticks.

    ``activity`` is log(tick count), ``trade_size`` is log(1 + mean volume), and ``movement`` is the
    exact median of ``|close - open| / open``.
    """
    ticks = filter_valid_ticks(records, "close", "volume", positive=["open"])
    price_moves = ticks.withColumn(
        "move", F.abs(col("close") - col("open")) / col("open")
    )
    trade_sizes = ticks.groupBy("symbol").agg(log1p(avg("volume")).alias("trade_size"))
    return (
        middle_values(price_moves, ["symbol"], "move")
        .where(col("value_count") >= min_ticks)
        .join(trade_sizes, "symbol")
        .withColumn("activity", log("value_count"))
        .withColumn("movement", (col("lower_middle") + col("upper_middle")) / 2)
        .select("symbol", *FEATURES)
    )


def cluster_peer_groups(
    records: DataFrame, max_clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Return :func:`build_symbol_profiles` with a k-means ``cluster_id``; 0 is the least active cluster."""
    # A fixed row order makes the seeded centroid initialisation deterministic.
    profiles = materialize(build_symbol_profiles(records).orderBy("symbol"))
    scaled = with_standardised_features(profiles, FEATURES)
    if scaled is None:
        return profiles.withColumn("cluster_id", lit(0))
    # Spark's k-means fails when k exceeds the number of distinct points.
    num_clusters = min(max_clusters, scaled.select("features").distinct().count())
    model = KMeans(k=num_clusters, seed=seed, maxIter=100, tol=1e-2).fit(scaled)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    centroid_ranks = lit([sorted(centroids).index(centroid) for centroid in centroids])
    cluster_id = get(centroid_ranks, col("prediction")).alias("cluster_id")
    return model.transform(scaled).select("symbol", *FEATURES, cluster_id)


@job
def cluster_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbols into four peer groups by activity, trade size and price movement."""
    return cluster_peer_groups(read_ticks(spark, data_dir))
