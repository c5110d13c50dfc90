"""Schemas and readers for the source tables.

Each table is a Parquet file, or a folder of Parquet files, named ``<table>.parquet``.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tickloom.storage import is_file

PRICE_FIELDS = ("close", "high", "low", "open", "volume")

_FILE_KEY = "xxhash64(_metadata.file_path)"
_PRICE_DATA = (
    "price_data struct<" + ", ".join(f"{name}: double" for name in PRICE_FIELDS) + ">"
)

SCHEMAS = {
    "tick_messages": (
        "record_offset bigint, topic string, partition_id bigint, arrived_at timestamp_ntz, "
        "record_key string, payload string"
    ),
    "ticks": (
        f"tick_id bigint, arrived_at timestamp_ntz, symbol string, tick_time string, {_PRICE_DATA}"
    ),
    "backfill_ticks": (
        "backfill_id bigint, fetched_at timestamp_ntz, symbol string, tick_time string, "
        f"{_PRICE_DATA}"
    ),
    "volume_snapshots": "symbol string, saved_at timestamp_ntz, total_volume double",
    "watchlists": "watchlist_id bigint, title string, symbols array<string>",
}

# Maps each price field to its column name in flattened tables, in column order.
FLAT_PRICE_NAMES = {
    "open": "open_price",
    "high": "high_price",
    "low": "low_price",
    "close": "close_price",
    "volume": "volume",
}
FLAT_PRICE_SCHEMA = ", ".join(f"{name} double" for name in FLAT_PRICE_NAMES.values())


def flat_price_columns() -> list[Column]:
    """Return the price fields aliased to their flattened column names."""
    return [col(field).alias(name) for field, name in FLAT_PRICE_NAMES.items()]


def table_path(data_dir: str, table: str) -> str:
    """Return the path of ``table`` under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``table`` with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def read_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored tick records, which are typed but not cleaned."""
    return read_table(spark, data_dir, "ticks")


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored broker records for all topics."""
    return read_table(spark, data_dir, "tick_messages")


def stream_table(spark: SparkSession, path: str, table: str, **options) -> DataFrame:
    """Read the Parquet file or folder at ``path`` as a stream with the schema of ``table``.

    ``options`` are passed to Spark's file source. Newly discovered files are read regardless of
    their age.
    """
    reader = spark.readStream.schema(SCHEMAS[table]).options(
        maxFileAge="36500d", **options
    )
    if is_file(spark, path):
        # The file source requires a folder or a glob, so convert a single file path to a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def file_key() -> Column:
    """Return a hash of each row's source file path."""
    return expr(_FILE_KEY)


def exclude_files(df: DataFrame, file_keys: Collection[int]) -> DataFrame:
    """Filter out the source files in ``file_keys``. Spark prunes them without opening them."""
    if not file_keys:
        return df
    return df.where(f"{_FILE_KEY} not in ({', '.join(f'{key}L' for key in file_keys)})")
