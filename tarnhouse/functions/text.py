"""Text normalization for matching spelling variants of a name."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def standard_name(name: Column) -> Column:
    """Normalize a name: strip accents, lowercase, and collapse and trim whitespace.

    Spark has no Unicode normalization, so that step runs in a pandas UDF. Apply this to distinct
    names to limit the overhead.
    """

    @F.pandas_udf("string")
    def strip_accents_udf(names: pd.Series) -> pd.Series:
        def strip_accents(text: str) -> str:
            if text.isascii():
                return text
            decomposed = unicodedata.normalize("NFD", text)
            return "".join(
                c for c in decomposed if not unicodedata.category(c).startswith("M")
            )

        return names.map(strip_accents, na_action="ignore")

    return F.trim(
        F.regexp_replace(F.lower(strip_accents_udf(name)), r"[ \t\r\n]+", " ")
    )
