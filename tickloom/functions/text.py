"""Text formatting for the printed reports.

Numbers follow Spark's double-to-string cast: plain notation (12.5, 0.0), switching to scientific
notation (1.25E7) from ten million up and below 0.001.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, format_string, lit

# Report headings, separators and horizontal rule. Downstream consumers match on this exact text.
PROFIT_HEADING = "Top Cryptocurrency to buy:"
PROFIT_SEPARATOR = " Profit: "
VOLUME_HEADING = "Top Cryptocurrency by volume traded(Symbol, Volume):"
VOLUME_SEPARATOR = " --> "
HORIZONTAL_RULE = "-----------------------------"


def format_average_line() -> Column:
    """Format ``symbol`` and ``avg_close`` as one line of console output."""
    return format_string("(%s,%s)", "symbol", col("avg_close").cast("string"))


def format_profit_line() -> Column:
    """Format ``symbol`` and ``profit`` as one line of the profit report."""
    return _format_line(PROFIT_SEPARATOR, "profit")


def format_volume_line() -> Column:
    """Format ``symbol`` and ``running_volume`` as one line of the volume report."""
    return _format_line(VOLUME_SEPARATOR, "running_volume")


def _format_line(separator: str, value_column: str) -> Column:
    return concat("symbol", lit(separator), col(value_column).cast("string"))
