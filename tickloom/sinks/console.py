"""Console sink for reports."""

from pyspark.sql import DataFrame


def print_report(report: DataFrame) -> None:
    """Print ``text`` grouped and ordered by ``window_end``, fetching one partition at a time."""
    previous_window_end = None
    for window_end, text in report.orderBy("window_end", "text").toLocalIterator():
        if window_end != previous_window_end:
            print(f"\nWindow ending {window_end} UTC")
            previous_window_end = window_end
        print(text, flush=True)
