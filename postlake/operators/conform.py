"""Conform data written with different columns or types to the lake schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.functions.numbers import decimal_number, whole_seconds
from postlake.functions.times import format_utc_timestamp
from postlake.schemas import LAKE_COLUMNS


def _cast_to_lake_type(name: str, value: Column, source_type: str) -> Column:
    if source_type == "timestamp":
        value = F.unix_seconds(value) if name == "ts" else format_utc_timestamp(value)
    elif source_type == "string":
        value = decimal_number(value)
    elif name == "ts":
        value = whole_seconds(value.try_cast("double"))
    return value.try_cast(LAKE_COLUMNS[name])


def conform_to_lake_schema(df: DataFrame) -> DataFrame:
    """Select exactly the lake's 14 columns, matched case-insensitively. Bad values never fail the job or drop a row.

    Missing columns and values that can't be cast become null. A numeric ``ts`` becomes a string of whole seconds.
    Columns that already have the target type are left unchanged, so predicate pushdown still works for them.
    """
    if df.dtypes == list(LAKE_COLUMNS.items()):
        return df
    source_columns = {
        source_name.lower(): (source_name, sql_type)
        for source_name, sql_type in df.dtypes
    }

    def conform_column(name: str) -> Column:
        if name not in source_columns:
            return F.lit(None).cast(LAKE_COLUMNS[name])
        source_name, source_type = source_columns[name]
        return (
            df[source_name]
            if source_type == LAKE_COLUMNS[name]
            else _cast_to_lake_type(name, df[source_name], source_type)
        )

    return df.select(*(conform_column(name).alias(name) for name in LAKE_COLUMNS))
