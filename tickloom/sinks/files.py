"""File sinks that write final results to a new path. Neither writer overwrites existing data."""

from pyspark.sql import DataFrame


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table and return that table."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def save_report(report: DataFrame, path: str) -> None:
    """Write each window's ``text``, sorted so that file name order matches time order."""
    report.orderBy("window_end").select("text").write.text(path)
