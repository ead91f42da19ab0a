"""Normalization of people's names for matching."""

import pandas as pd
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


@pandas_udf(StringType())
def folded_name(name: pd.Series) -> pd.Series:
    """Normalize a name to Unicode NFC, lowercase it and trim leading and trailing spaces.

    This is a UDF because Spark has no built-in function for Unicode normalization.
    """
    return name.astype("string").str.normalize("NFC").str.lower().str.strip(" ")
