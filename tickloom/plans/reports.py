"""Text file reports for analyses 2 and 3 on historical data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tickloom.catalog import job
from tickloom.functions.text import (
    PROFIT_HEADING,
    VOLUME_HEADING,
    format_profit_line,
    format_volume_line,
)
from tickloom.operators.reports import profit_report, volume_report
from tickloom.plans.profit import top_profit
from tickloom.plans.volume import top_running_volume
from tickloom.sinks.files import save_report
from tickloom.sources.tables import read_ticks
from tickloom.storage import materialize, new_run_folder


def write_profit_report(records: DataFrame, path: str) -> DataFrame:
    """Write one recommendation per window to ``path`` and return the rows with report text."""
    leaders = materialize(top_profit(records).drop("window_start"))
    save_report(profit_report(leaders), path)
    return leaders.withColumns(
        {"heading": lit(PROFIT_HEADING), "report_line": format_profit_line()}
    )


def write_volume_report(records: DataFrame, path: str) -> DataFrame:
    """Write each interval's running top four to ``path`` and return the rows with report text."""
    leaders = materialize(top_running_volume(records))
    save_report(volume_report(leaders), path)
    return leaders.withColumns(
        {"heading": lit(VOLUME_HEADING), "report_line": format_volume_line()}
    )


@job
def profit_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the text report for analysis 2: one buy recommendation per window."""
    return write_profit_report(
        read_ticks(spark, data_dir), new_run_folder(spark, "profit-report")
    )


@job
def volume_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the text report for analysis 3: the top four symbols by running volume per interval."""
    return write_volume_report(
        read_ticks(spark, data_dir), new_run_folder(spark, "volume-report")
    )
