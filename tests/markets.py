"""A small market dataset of edge cases. All data, including malformed messages, is synthetic."""

import math
import random
from datetime import timedelta
from pathlib import Path

from tests.rows import (
    at_minute,
    make_backfill_tick,
    payload,
    make_broker_record,
    make_tick,
    write_tables,
    format_producer_time,
)

# The full-width letter sorts first by code point; the emoji sorts first by UTF-16 code unit.
PEGGED = ("Ｐ", "🪙")
_DURATION_MINUTES = 560
_GAP_MINUTES = range(200, 245)
_EDGE_CASE_NUMBERS = (None, math.nan, math.inf, -math.inf, 0.0, -0.0, -1.0)
_EXTREME_NUMBERS = (4e-9, 123456789012.5)
_MALFORMED_TIMESTAMPS = (
    None,
    "",
    "2025-02-30 10:00:00.000",
    "2025-03-08 24:00:00.000",
    "2025-03-08 21:00:00",
    "2025-03-08T21:00:00.000",
    "2025-03-08 21:00:00.000\n",
    "1969-12-31 23:57:00.500",
    "2099-12-31 04:18:05.432",
)
_PAYLOAD_CORRUPTIONS = (
    lambda text: None,
    lambda text: " \t\r\n",
    lambda text: "null",
    lambda text: text[: len(text) // 2],
    lambda text: f"[{text}]",
    lambda text: text.replace('"', "'"),
    lambda text: text.replace("symbol", "Symbol"),
    lambda text: f"\n {text} and more }}",
    lambda text: '{"symbol":"UNSET",' + text[1:],
    lambda text: text[:-1] + ',"symbol":703}',
    lambda text: text[:-1] + ',"symbol":true}',
    lambda text: text[:-1] + ',"priceData":"gone"}',
    lambda text: text[:-1] + ',"venue":{"name":"x"},"venue":null}',
    lambda text: text[:-2] + ',"trades":4,"volume":"-12.5"}}',
    lambda text: text[:-2] + ',"close":"n/a"}}',
    lambda text: text[:-2] + ',"volume":1e999}}',
)


def write_edge_case_market(folder: Path) -> str:
    """Write all tables to ``folder``, with their rows in random order."""
    rng = random.Random(7)
    ticks = _corrupt_ticks(_make_clean_ticks(rng), rng)
    tables = {
        "ticks": ticks,
        "tick_messages": _make_messages(ticks, rng),
        "backfill_ticks": _make_backfill(ticks, rng),
        "volume_snapshots": _make_snapshots(),
        "watchlists": _make_watchlists(),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return write_tables(folder, **tables)


def _make_clean_ticks(rng: random.Random) -> list[dict]:
    ticks = []
    prices = {"AAA": 5000.0, "BBB": 0.004, "CCC": 20.0, "LONE": 3.0, "": 7.0}
    for minute in range(_DURATION_MINUTES):
        market_return = rng.gauss(0, 0.002)
        for symbol, price in prices.items():
            log_return = (
                rng.gauss(0, 0.002)
                if symbol == "LONE"
                else rng.gauss(market_return, 0.0004)
            )
            prices[symbol] = close = price * math.exp(log_return)
            if minute not in _GAP_MINUTES and rng.random() < (
                0.05 if symbol == "" else 0.7
            ):
                arrival_minute = minute + rng.choice([0, 0, rng.random()])
                event_minute = arrival_minute - rng.choice(
                    [0, 0, 0, 0.02, 1, 6, 70, 720, 721, -3, -720]
                )
                volume = round(rng.lognormvariate(3, 1.5), 3) * rng.choice([1, -1])
                ticks.append(
                    make_tick(
                        arrival_minute,
                        symbol,
                        round(price, 10),
                        close,
                        volume,
                        event_minute,
                    )
                )

    # Two pegged coins tie in profit and in volume, but only if their sums are exact.
    for minute in (*range(0, 190, 10), *range(250, 400, 5), 620):
        ticks += [
            make_tick(minute, PEGGED[1], 0.1, 60.3, volume)
            for volume in (5000.1, 5000.2, 0.3)
        ]
        ticks.append(make_tick(minute, PEGGED[0], 1.1, 61.3, -10000.6))
    ticks += [
        make_tick(minute * 2.5, "STUCK", 2.0, 2.0 + minute // 70, 0.0)
        for minute in range(75)
    ]
    # Simulate a hot key: after the gap, a third of all ticks share one symbol and arrival time.
    for step in range(len(ticks) // 2):
        close = round(9 + rng.gauss(0, 0.1) * rng.choice([1, 1, 1, 1, 3, 20]), 4)
        ticks.append(
            make_tick(
                _GAP_MINUTES.stop,
                "HOT",
                9.0,
                close,
                1.5,
                _GAP_MINUTES.start + step / 100,
            )
        )
    ticks += [
        make_tick(30, symbol)
        for symbol in ("aaa", " AAA", "ＡＡＡ", "　bbb ", "ß", "SS", " ")
    ]
    return ticks


def _corrupt_ticks(ticks: list[dict], rng: random.Random) -> list[dict]:
    for row in ticks:
        draw = rng.random()
        if row["symbol"] in PEGGED:
            continue
        if draw < 0.01:
            row["symbol"] = None
        elif draw < 0.02:
            row["price_data"] = None
        elif draw < 0.05:
            row["tick_time"] = rng.choice(_MALFORMED_TIMESTAMPS)
        elif draw < 0.15:
            field = rng.choice(list(row["price_data"]))
            if field != "close" or row["symbol"] in ("HOT", "LONE", "CCC"):
                numbers = (
                    _EDGE_CASE_NUMBERS
                    if field == "close"
                    else _EDGE_CASE_NUMBERS + _EXTREME_NUMBERS
                )
                row["price_data"][field] = rng.choice(numbers)
    duplicates = [
        row
        | {
            "arrived_at": row["arrived_at"]
            + timedelta(minutes=rng.choice([0, 0.5, 300]))
        }
        for row in rng.choices(ticks, k=60)
    ]
    ticks = ticks + duplicates
    ids = rng.sample(range(-1000, 10**6), len(ticks))
    return [row | {"tick_id": tick_id} for row, tick_id in zip(ticks, ids)]


def _make_messages(ticks: list[dict], rng: random.Random) -> list[dict]:
    records, offsets = [], {}
    for row in sorted(ticks, key=lambda row: row["arrived_at"]):
        topic_partition = rng.choice(
            [("quotes", 0), ("quotes", 0), ("quotes", 1), ("Quotes", 0)]
        )
        offsets[topic_partition] = offsets.get(topic_partition, -300) + rng.choice(
            [1] * 30 + [2, 500]
        )
        text = payload(row)
        if len(records) > 300 and rng.random() < 0.1:
            text = rng.choice(_PAYLOAD_CORRUPTIONS)(text)
        position = {
            "topic": topic_partition[0],
            "partition_id": topic_partition[1],
            "record_offset": offsets[topic_partition],
        }
        records.append(
            make_broker_record(0, text, arrived_at=row["arrived_at"], **position)
        )
    records += [
        make_broker_record(
            5, payload(make_tick(5, "CLEAN")), partition_id=9, record_offset=offset
        )
        for offset in range(200)
    ]
    records.append(make_broker_record(6, "{}", partition_id=9, record_offset=200))
    records.append(make_broker_record(6, payload(make_tick(6, "CLEAN")), topic="clean"))
    return records + rng.choices(records, k=40)


def _make_backfill(ticks: list[dict], rng: random.Random) -> list[dict]:
    rows = [make_backfill_tick(row) for row in rng.sample(ticks, 150)]
    for row in rng.choices(rows, k=80):
        revised_prices = make_tick(0, None, rng.random(), rng.random(), -5.0)[
            "price_data"
        ]
        rows.append(
            make_backfill_tick(
                row | {"price_data": revised_prices}, rng.choice([900, 1000, 1100])
            )
        )
    rows += [
        make_backfill_tick(make_tick(minute, "AAA", 1.0, 2.0))
        for minute in _GAP_MINUTES
    ]
    rows.append(
        make_backfill_tick(
            make_tick(0, "NEW", tick_time=format_producer_time(at_minute(3000)))
        )
    )
    return rows + rng.choices(rows, k=10)


def _make_snapshots() -> list[dict]:
    totals = [
        ("AAA", -60, 1e9),
        ("AAA", 100, 946956365.53),
        ("AAA", 100, 12.0),
        ("AAA", 100, 946956365.53),
        ("AAA", 300, math.nan),
        ("HOT", _GAP_MINUTES.stop, 0.123456785),
        ("BBB", 5000, -4.0),
        ("GONE", 0, 0.0),
        ("CCC", 0, None),
        (None, 0, 5.0),
    ]
    return [
        {"symbol": symbol, "saved_at": at_minute(minute), "total_volume": total}
        for symbol, minute, total in totals
    ]


def _make_watchlists() -> list[dict]:
    watchlists = [
        None,
        [],
        [None],
        ["AAA", "BBB", "CCC", "HOT"],
        ["HOT", "CCC", "BBB", "AAA", "AAA", None],
        [*PEGGED, "NEVER"],
        ["STUCK", "", "aaa"],
    ]
    return [
        {"watchlist_id": i, "symbols": symbols} for i, symbols in enumerate(watchlists)
    ]
