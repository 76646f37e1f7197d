"""Order rows for files that are read in sequence: any keys, nulls last, and orders given by a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def given_order(df: DataFrame, column: str, order: DataFrame) -> DataFrame:
    """Add ``position``: that of the row's value in ``order`` (the same column, position); null for other values."""
    return df.join(order.select(column, "position"), column, "left").select(*df.columns, "position")


def write_in_order(df: DataFrame, path: str, *keys: Column | str, format: str = "csv") -> None:
    """Write ``df`` so that its files, read by name, hold the rows in the order of ``keys``.

    A key's name means rising values with nulls last. Spark deals the rows out
    by ranges of the keys, so that each task sorts its own range.
    """
    order = [F.col(k).asc_nulls_last() if isinstance(k, str) else k for k in keys]
    df.orderBy(*order).write.mode("overwrite").option("header", True).format(format).save(path)
