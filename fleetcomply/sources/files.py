"""File sources: multi-part CSV exports and user roster files.

Both are read with Spark's CSV reader, one task per file part (multi-line CSV cannot
be split inside a file), so a large export is read in parallel across its parts.
A quoted empty field is empty text and an unquoted empty field is null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fleetcomply.config import DEFAULT_RULES, Rules
from fleetcomply.sources.tables import null_tokens

# Stands in for a quoted empty field while parsing, so it stays apart from null.
_EMPTY_MARK = "\u0000"


def _csv(spark: SparkSession, schema: StructType | None = None, header: bool = False):
    reader = (spark.read.option("header", header).option("multiLine", True)
              .option("escape", '"').option("emptyValue", _EMPTY_MARK)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    return reader.schema(schema) if schema is not None else reader


def _restore_empty(df: DataFrame) -> DataFrame:
    return df.select(*[
        F.when(F.col(f"`{f.name}`") == _EMPTY_MARK, F.lit("")).otherwise(F.col(f"`{f.name}`"))
        .alias(f.name) if isinstance(f.dataType, StringType) else F.col(f"`{f.name}`")
        for f in df.schema.fields])


def read_csv_parts(spark: SparkSession, path: str, columns: list[str],
                   rules: Rules = DEFAULT_RULES) -> DataFrame:
    """A headerless multi-part CSV export as text columns.

    Rows equal to the column names (the header each part starts with, or one repeated
    inside a part) are dropped wherever they are; null tokens become null.
    """
    schema = StructType([StructField(c, StringType()) for c in columns])
    raw = _restore_empty(_csv(spark, schema).csv(path))
    is_header = F.lit(True)
    for c in columns:
        is_header = is_header & (F.col(f"`{c}`") == F.lit(c))
    return null_tokens(raw.where(~F.coalesce(is_header, F.lit(False))), rules)


def _unnamed(name: str, position: int) -> bool:
    """A header cell that was empty: Spark names it ``_c<i>`` (or by the empty marker)."""
    return name == f"_c{position}" or name.startswith(_EMPTY_MARK) or name.strip() == ""


def read_roster(spark: SparkSession, path: str, *, types: dict[str, str] | None = None,
                machine_names: DataFrame | None = None,
                machine_column: str = "Netbios_Name0") -> DataFrame:
    """A roster file with a header row, without its unnamed columns.

    ``types`` casts named columns to their types (text that does not parse gives null).
    With ``machine_names`` (one column ``name``), only rows whose machine name equals a
    listed name exactly are kept; no null-token cleaning is applied.
    """
    raw = _restore_empty(_csv(spark, header=True).csv(path))
    named = [c for i, c in enumerate(raw.columns) if not _unnamed(c, i)]
    typed = raw.select(*[
        (F.col(f"`{c}`").try_cast(types[c]) if types and c in types and types[c] != "string"
         else F.col(f"`{c}`")).alias(c) for c in named])
    if machine_names is None:
        return typed
    names = machine_names.select(F.col("name").alias("_roster_name")).distinct()
    return (typed.join(names, typed[machine_column] == names["_roster_name"], "left_semi"))
