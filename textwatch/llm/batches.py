"""Python functions over whole texts, with bounded memory in every task."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from textwatch.session import BATCH_BYTES, bound_batches

__all__ = ["BATCH_BYTES", "map_texts"]


def map_texts(rows: DataFrame, run: Callable, schema: StructType | str) -> DataFrame:
    """``rows.mapInArrow(run, schema)`` in batches of at most ``BATCH_BYTES``, or of one longer text."""
    bound_batches(rows.sparkSession)
    return rows.mapInArrow(run, schema)
