"""Intermediate tables in the shared checkpoint folder, and size-checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotecast.session import checkpoint_root

BROADCAST_ROWS = 300_000


def stored(df: DataFrame) -> DataFrame:
    """Write a table below the shared checkpoint folder and read it back.

    This cuts the lineage: executors lost later cost only the tasks that were running.
    """
    path = f"{checkpoint_root(df.sparkSession)}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored table of short rows for broadcasting if it has at most ``rows`` rows."""
    return F.broadcast(df) if df.count() <= rows else df


def text_hash(text: Column | str = "text") -> Column:
    """Tells rows with the same doc_id apart by their text."""
    return F.xxhash64(text)


def drop_rows(documents: DataFrame, rows: DataFrame) -> DataFrame:
    """Documents without those whose doc_id and text_hash stand in ``rows``; null ids match null ids."""
    found = small(stored(rows.select(F.col("doc_id").cast("bigint").alias("_id"), F.col("text_hash").alias("_hash")).distinct()))
    same = documents["doc_id"].cast("bigint").eqNullSafe(found["_id"]) & (text_hash(documents["text"]) == found["_hash"])
    return documents.join(found, same, "left_anti")
