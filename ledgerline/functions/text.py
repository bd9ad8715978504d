"""Text rules that Spark SQL has no built-in function for."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def _nfc_batch(values: pd.Series) -> pd.Series:
    return values.str.normalize("NFC") if values.notna().any() else values


def nfc(col: Column) -> Column:
    """Unicode NFC form of a string column (Arrow-batched; NULL stays NULL).

    Text of ASCII characters is in that form already.
    """
    return _nfc_batch(col)
