"""Small tables built row by row. All symbols, prices and messages are made up for the tests."""

import json
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tickloom.sources.tables import SCHEMAS

# A Saturday evening, six hours before daylight saving time starts in the test time zone.
START = datetime(2025, 3, 8, 20)

_TIMESTAMP_TYPE = pa.timestamp("us")
_PRICE_DATA_TYPE = pa.struct(
    [(name, pa.float64()) for name in ("close", "high", "low", "open", "volume")]
)
_RECORD_FIELDS = {
    "symbol": pa.string(),
    "tick_time": pa.string(),
    "price_data": _PRICE_DATA_TYPE,
}
_TABLE_SCHEMAS = {
    "ticks": {"tick_id": pa.int64(), "arrived_at": _TIMESTAMP_TYPE, **_RECORD_FIELDS},
    "backfill_ticks": {
        "backfill_id": pa.int64(),
        "fetched_at": _TIMESTAMP_TYPE,
        **_RECORD_FIELDS,
    },
    "tick_messages": {
        "record_offset": pa.int64(),
        "topic": pa.string(),
        "partition_id": pa.int64(),
        "arrived_at": _TIMESTAMP_TYPE,
        "record_key": pa.string(),
        "payload": pa.string(),
    },
    "volume_snapshots": {
        "symbol": pa.string(),
        "saved_at": _TIMESTAMP_TYPE,
        "total_volume": pa.float64(),
    },
    "watchlists": {
        "watchlist_id": pa.int64(),
        "title": pa.string(),
        "symbols": pa.list_(pa.string()),
    },
}

_ids = count(1)


def at_minute(minute: float) -> datetime:
    """Return the timestamp ``minute`` minutes after ``START``."""
    return START + timedelta(minutes=minute)


def format_producer_time(timestamp: datetime) -> str:
    """Return ``timestamp`` as a string in the producer's format."""
    return timestamp.isoformat(" ", "milliseconds")


def make_tick(
    minute, symbol, open=1.0, close=1.0, volume=1.0, own_minute=None, **overrides
) -> dict:
    """Build a tick row arriving at ``minute``, with event time ``own_minute`` (default: ``minute``)."""
    prices = {
        "close": close,
        "high": close,
        "low": open,
        "open": open,
        "volume": volume,
    }
    return {
        "tick_id": next(_ids),
        "arrived_at": at_minute(minute),
        "symbol": symbol,
        "tick_time": format_producer_time(
            at_minute(minute if own_minute is None else own_minute)
        ),
        "price_data": prices,
    } | overrides


def payload(row: dict) -> str:
    """Serialize a tick row as the producer's JSON payload."""
    body = {
        "symbol": row["symbol"],
        "timestamp": row["tick_time"],
        "priceData": row["price_data"],
    }
    return json.dumps(body, separators=(",", ":"), ensure_ascii=False)


def make_broker_record(minute, text, **overrides) -> dict:
    """Build a broker record on the live topic with ``text`` as its payload."""
    position = {"topic": "quotes", "partition_id": 0, "record_offset": next(_ids)}
    return position | {"arrived_at": at_minute(minute), "payload": text} | overrides


def message(minute, symbol, open=1.0, close=1.0, volume=1.0, **overrides) -> dict:
    """Build a broker record containing a well-formed tick."""
    return make_broker_record(
        minute, payload(make_tick(minute, symbol, open, close, volume)), **overrides
    )


def make_backfill_tick(row: dict, minute: float = 1000) -> dict:
    """Build a backfill row for a tick refetched from the provider at ``minute``."""
    return row | {"backfill_id": next(_ids), "fetched_at": at_minute(minute)}


def make_dataframe(
    spark: SparkSession, rows: list[dict], table: str = "ticks"
) -> DataFrame:
    """Create a DataFrame from ``rows`` with the schema of ``table``."""
    return spark.createDataFrame(_as_arrow(table, rows), SCHEMAS[table])


def write_file(path: Path, table: str, rows: list[dict]) -> str:
    """Write ``rows`` to a single Parquet file with the schema of ``table``."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_as_arrow(table, rows), path)
    return str(path)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every table to ``folder``; omitted tables are written with no rows."""
    for table in _TABLE_SCHEMAS:
        write_file(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def _as_arrow(table: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, pa.schema(_TABLE_SCHEMAS[table]))
