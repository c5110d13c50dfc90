"""Test corpus queries that have a SQL equivalent against DuckDB."""

import duckdb
import pytest
from pyspark.sql.functions import col, crc32, when

from tickloom.llm.corpus import read_corpus
from tickloom.llm.queries import (
    expected_sql,
    jaccard_components,
    line_dedup,
    warc_round_trip,
)

TEXT_COLUMNS = {"documents": "text", "pages": "html"}


@pytest.fixture(scope="module")
def gappy_corpus(spark, sample_corpus, tmp_path_factory) -> str:
    """Write a copy of the sample corpus with some texts replaced by nulls or empty strings."""
    data_dir = tmp_path_factory.mktemp("gappy")
    for table, column in TEXT_COLUMNS.items():
        bucket = crc32(column) % 25
        text = when(bucket == 0, "").when(bucket > 1, col(column))
        df = read_corpus(spark, sample_corpus, table).withColumn(column, text)
        df.write.parquet(f"{data_dir}/{table}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("query", [jaccard_components, line_dedup, warc_round_trip])
def test_query_matches_reference_sql(spark, gappy_corpus, query):
    with duckdb.connect() as connection:
        for table in TEXT_COLUMNS:
            connection.read_parquet(
                f"{gappy_corpus}/{table}.parquet/*.parquet"
            ).create_view(table)
        expected = connection.sql(expected_sql(query)).to_arrow_table()
    actual = query(spark, gappy_corpus).toArrow()
    sort_key = expected.column_names[0]
    assert (
        actual.sort_by(sort_key).to_pylist() == expected.sort_by(sort_key).to_pylist()
    )
