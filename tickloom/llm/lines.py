"""Line-level deduplication of repeated text, such as menus, notices and quoted passages."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    flatten,
    get,
    lit,
    md5,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from tickloom.llm.corpus import carried, text_or_empty
from tickloom.storage import make_checkpointer

_TRIM_CHARS = " \t\r\x0b\x0c"
_ADDED_COLUMNS = ("n_lines", "n_removed_lines", "removed_lines")


def remove_repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Remove every sequence of ``window`` consecutive lines that duplicates an earlier one.

    Lines are split on line feeds, trimmed and compared by 128-bit hash. The sliding window skips
    blank lines, but blank lines inside a duplicate window are removed with it. Occurrences are
    ordered by ``doc_id``, then by position within the document.

    Every row is returned with its ``text`` deduplicated, plus ``n_lines``, ``n_removed_lines`` and
    ``removed_lines``, the maximal spans of removed line indices (zero-based, stop exclusive).
    Existing columns with these names are overwritten. Null text stays null and has no lines, and
    text with fewer than ``window`` lines is unchanged. Rows with the same ``doc_id`` and text
    count as one document and get the same result. A null ``doc_id`` sorts first.
    """
    if window < 1:
        raise ValueError("A window needs at least one line.")
    doc_key = struct("row.doc_id", xxhash64(text_or_empty("row.text")).alias("version"))
    rows = carried(docs, *_ADDED_COLUMNS).withColumn("document", doc_key)

    # Join back only first occurrences; every other window is a duplicate. This avoids skew: a very
    # common window is partially aggregated before the shuffle and is never used as a join key.
    windows = _with_lines(rows).select(
        "document", posexplode(_window_hashes(window)).alias("place", "hash")
    )
    first_occurrences = (
        windows.groupBy("hash")
        .agg(F.min(struct("document", "place")).alias("first"))
        .groupBy(col("first.document").alias("document"))
        .agg(collect_list("first.place").alias("firsts"))
    )
    # Spark only splits a skewed join partition if both sides come directly from a shuffle.
    first_occurrences = make_checkpointer(docs.sparkSession, "repeated-lines")(
        first_occurrences
    ).hint("merge")
    annotated = _with_lines(rows.join(first_occurrences, "document", "left"))
    annotated = annotated.withColumn("covered", _duplicate_line_indices(window))

    lines = col("lines")
    duplicate_indices = col("covered")
    retained_lines = transform(
        array_except(_array_indices(lines), duplicate_indices), lambda i: lines[i]
    )
    has_text = col("row.text").isNotNull()
    deduplicated = annotated.select(
        col("row")
        .withField("text", when(has_text, array_join(retained_lines, "\n")))
        .alias("row"),
        when(has_text, size(lines)).otherwise(0).cast("long").alias("n_lines"),
        size(duplicate_indices).cast("long").alias("n_removed_lines"),
        _indices_to_spans(duplicate_indices).alias("removed_lines"),
    )
    return deduplicated.select("row.*", *_ADDED_COLUMNS)


def _with_lines(df: DataFrame) -> DataFrame:
    return df.withColumn("lines", split(text_or_empty("row.text"), "\n"))


def _window_hashes(window: int) -> Column:
    def hash_windows(line_hashes: Column) -> Column:
        def hash_window_at(start: Column) -> Column:
            return unhex(md5(array_join(F.slice(line_hashes, start + 1, window), "")))

        return transform(_window_start_indices(line_hashes, window), hash_window_at)

    non_blank_lines = F.filter(transform("lines", _trim_line), lambda line: line != "")
    return _let(transform(non_blank_lines, lambda line: md5(line)), hash_windows)


def _duplicate_line_indices(window: int) -> Column:
    """Return the sorted indices of lines in windows that are not first occurrences."""

    def find_duplicates(non_blank_indices: Column) -> Column:
        first_starts = coalesce("firsts", array().cast("array<int>"))
        duplicate_starts = array_except(
            _window_start_indices(non_blank_indices, window), first_starts
        )
        spans = transform(
            duplicate_starts,
            lambda i: sequence(non_blank_indices[i], non_blank_indices[i + window - 1]),
        )
        return array_distinct(flatten(spans))

    line_indices = transform("lines", lambda line, i: when(_trim_line(line) != "", i))
    return _let(array_compact(line_indices), find_duplicates)


def _indices_to_spans(indices: Column) -> Column:
    starts = F.filter(
        indices, lambda line, i: ~get(indices, i - 1).eqNullSafe(line - 1)
    )
    ends = F.filter(indices, lambda line, i: ~get(indices, i + 1).eqNullSafe(line + 1))
    return zip_with(
        starts,
        ends,
        lambda start, end: struct(start.alias("start"), (end + 1).alias("stop")),
    )


def _trim_line(line: Column) -> Column:
    return btrim(line, lit(_TRIM_CHARS))


def _array_indices(values: Column) -> Column:
    return transform(values, lambda _, i: i)


def _window_start_indices(values: Column, window: int) -> Column:
    return _array_indices(F.slice(values, window, size(values)))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once rather than on every lambda call."""
    return transform(array(value), body)[0]
