"""Text reports for the three analyses, shared by file and console output."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    lit,
    sort_array,
    struct,
    when,
)

from tickloom.functions.text import (
    PROFIT_HEADING,
    HORIZONTAL_RULE,
    VOLUME_HEADING,
    format_average_line,
    format_profit_line,
    format_volume_line,
)


def format_average_report(averages: DataFrame, max_rows: int = 10) -> DataFrame:
    """Format the mean closes of the first ``max_rows`` symbols as ``text`` per ``window_end``."""
    row_number = F.row_number().over(Window.partitionBy("window_end").orderBy("symbol"))
    line = when(col("place") <= max_rows, format_average_line()).otherwise("...")
    truncated = averages.withColumn("place", row_number).where(
        col("place") <= max_rows + 1
    )
    return truncated.groupBy("window_end").agg(
        _concat_lines(line, order="place").alias("text")
    )


def profit_report(leaders: DataFrame) -> DataFrame:
    """Format the heading and profit leader as ``text`` per ``window_end``."""
    text = concat_ws("\n", lit(PROFIT_HEADING), format_profit_line())
    return leaders.select("window_end", text.alias("text"))


def volume_report(leaders: DataFrame) -> DataFrame:
    """Format the heading and ranking between horizontal rules as ``text`` per ``window_end``."""
    lines = _concat_lines(format_volume_line(), order="volume_rank")
    text = concat_ws(
        "\n", lit(HORIZONTAL_RULE), lit(VOLUME_HEADING), lines, lit(HORIZONTAL_RULE)
    )
    return leaders.groupBy("window_end").agg(text.alias("text"))


def _concat_lines(line: Column, order: str) -> Column:
    """Aggregate a small group of lines into a newline-separated string, sorted by ``order``."""
    ordered = sort_array(collect_list(struct(order, line.alias("line"))))
    return array_join(ordered["line"], "\n")
