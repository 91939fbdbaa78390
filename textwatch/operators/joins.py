"""Attaching small per-comparison tables without cross joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def attach(df: DataFrame, table: DataFrame, by: Sequence[str], cols: Sequence[str], how: str = "left") -> DataFrame:
    """Add per-comparison columns of ``table`` to ``df``.

    With comparison columns ``by`` this is an equi-join on them (the table is small, one
    row per comparison, so adaptive execution broadcasts it). Without, ``table`` holds a
    single row and its columns become scalar subqueries. A literal join key would be
    folded away by the optimizer and turn the join into a cross join, so none is used.
    """
    by = list(by)
    if by:
        return df.join(table.select(*by, *cols), by, how)
    return df.select("*", *[table.select(c).scalar().alias(c) for c in cols])
