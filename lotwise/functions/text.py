"""Text expressions."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_name(name: Column) -> Column:
    """Normalize to Unicode NFC, trim spaces and lowercase regardless of locale. Accents and inner spaces are kept.

    Spark has no built-in Unicode normalization, so this uses a pandas UDF. Apply it to distinct names, not every row.
    """

    @F.pandas_udf("string")
    def normalize(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC").str.strip(" ").str.lower()

    return normalize(name)
