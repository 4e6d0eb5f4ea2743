"""Text helpers shared by the corpus operators."""

from __future__ import annotations

import string

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType


@F.pandas_udf(BinaryType())
def compressed(texts: pd.Series) -> pd.Series:
    """Texts as compressed UTF-8, to move less in a shuffle; null counts as empty."""
    pack = zstandard.ZstdCompressor(level=1).compress
    return texts.map(lambda t: pack((t or "").encode("utf-8", "surrogatepass")))


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is; null stays null."""
    plain = F.length(text) == F.octet_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def as_rows(docs: DataFrame) -> DataFrame:
    """``docs`` with every row packed into one column ``row``.

    Working columns added beside it can't clash with the table's own; fields
    are read as ``row.name`` and ``select("row.*")`` gives the table back.
    """
    return docs.select(F.struct("*").alias("row"))
