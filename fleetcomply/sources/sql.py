"""Caller-supplied SQL over the inventory tables, answered as text.

The tables are registered as temporary views under their own names (null tokens
already read as null), the statement runs through Catalyst like any other query, and
every result column is returned as text, the shape warehouse exports have.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcomply.sources.registry import INVENTORY_TABLES
from fleetcomply.sources.tables import MissingTableError, null_tokens, read_table


def register_views(spark: SparkSession, tables_dir: str,
                   names: tuple[str, ...] = INVENTORY_TABLES) -> list[str]:
    """Register every available table as a temporary view; returns the names registered."""
    registered = []
    for name in names:
        try:
            read_table(spark, tables_dir, name).createOrReplaceTempView(name)
            registered.append(name)
        except MissingTableError:
            continue
    return registered


def sql_query(spark: SparkSession, tables_dir: str, statement: str,
              args: dict[str, Any] | None = None) -> DataFrame:
    """Run ``statement`` (named parameters in ``args``) and return every column as text."""
    register_views(spark, tables_dir)
    result = spark.sql(statement, args=args) if args else spark.sql(statement)
    as_text = result.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in result.columns])
    return null_tokens(as_text)
