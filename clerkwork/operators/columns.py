"""Conform a DataFrame to a schema, and avoid re-evaluating expensive expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode
from pyspark.sql.types import StructType


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` in order and cast them to its types. Raise ValueError if any is missing."""
    actual_types = dict(df.dtypes)
    missing_cols = [
        col_name for col_name in schema.names if col_name not in actual_types
    ]
    if missing_cols:
        raise ValueError(f"missing columns: {', '.join(missing_cols)}")
    casts = {
        field.name: col(field.name).cast(field.dataType)
        for field in schema
        if actual_types[field.name] != field.dataType.simpleString()
    }
    selected_df = df.select(*schema.names)
    return selected_df.withColumns(casts) if casts else selected_df


def evaluate_once(df: DataFrame, output_col: str, expr: Column) -> DataFrame:
    """Add an expensive column, such as a parsed document, so that it is evaluated only once per row.

    The optimizer inlines a regular column's expression into every downstream filter. It does not inline
    generator output, so the expression is wrapped in a single-element ``explode``.
    """
    return df.withColumn(output_col, explode(array(expr)))
