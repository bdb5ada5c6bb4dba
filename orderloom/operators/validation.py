"""Schema and completeness checks for DataFrames."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnan, isnotnull, lit
from pyspark.sql.types import DoubleType, FloatType

from orderloom.errors import EmptyInput, MissingColumns


def require_columns(df: DataFrame, required: Sequence[str], table_name: str) -> None:
    """Raise ``MissingColumns`` if any ``required`` column is missing (case-sensitive). Reads no data."""
    available = set(df.columns)
    if missing := [name for name in required if name not in available]:
        raise MissingColumns(f"[{table_name}] lacks columns {missing}")


def require_rows(df: DataFrame, table_name: str) -> None:
    """Raise ``EmptyInput`` if ``df`` is empty. Stops reading at the first row."""
    if df.isEmpty():
        raise EmptyInput(f"[{table_name}] has no rows")


def is_complete(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return a predicate that is true where none of ``columns`` is null or, for floating-point columns, NaN.

    Unlike ``dropna``, this predicate can be pushed down to the file scan.
    """
    checks = [isnotnull(name) for name in columns]
    checks += [
        ~isnan(name)
        for name in columns
        if isinstance(df.schema[name].dataType, DoubleType | FloatType)
    ]
    return reduce(operator.and_, checks) if checks else lit(True)


def drop_incomplete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null or NaN in any of ``columns``."""
    return df.where(is_complete(df, columns)) if columns else df
