"""Symbol normalisation."""

import string
import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, translate, trim


def normalise_symbol(symbol: Column) -> Column:
    """Normalise ``symbol`` to Unicode NFKC, trim surrounding spaces and uppercase ASCII letters.

    Spark has no built-in Unicode normalisation, so that step runs in a Python UDF. Apply this to
    distinct symbols, not to every tick.
    """

    @arrow_udf("string")
    def nfkc(texts: pa.Array) -> pa.Array:
        normalised = [
            text and unicodedata.normalize("NFKC", text) for text in texts.to_pylist()
        ]
        return pa.array(normalised, pa.string())

    return translate(trim(nfkc(symbol)), string.ascii_lowercase, string.ascii_uppercase)
