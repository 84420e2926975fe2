"""Wrap user-supplied Python functions as pandas UDFs that run on Arrow batches."""

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DataType, StringType


def vectorized_udf(
    function: Callable[[pd.Series], pd.Series], return_type: DataType = StringType()
) -> Callable[[Column], Column]:
    """Create a pandas UDF from a function that maps a Series to a Series of the same length."""

    @pandas_udf(return_type)
    def apply(values: pd.Series) -> pd.Series:
        return function(values)

    return apply


def text_udf(function: Callable[[str], str | None]) -> Callable[[Column], Column]:
    """Create a pandas UDF from a string-to-string function. Nulls pass through without calling the function."""
    return vectorized_udf(lambda values: values.map(function, na_action="ignore"))
