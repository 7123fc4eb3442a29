"""Reading inventory tables: null tokens, internal columns and exact column names.

Warehouse exports mark missing values with the texts ``null``/``NULL``/``Null`` and
carry load-bookkeeping columns named ``__*``. Both are handled here, once, as a single
projection over the scan, so Catalyst still prunes columns and pushes filters on the
untouched columns down to the Parquet reader.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from fleetcomply.config import DEFAULT_RULES, Rules
from fleetcomply.functions.text import first_non_empty, null_token, parse_int


class MissingTableError(RuntimeError):
    """A table the job cannot run without is not available."""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table exactly as stored. Raises MissingTableError when its path does not exist.

    Any other error, such as that of an empty folder, is passed on: a table that is there but
    can't be read must not count as one that was never supplied.
    """
    try:
        return spark.read.parquet(table_path(tables_dir, name))
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        raise MissingTableError(f"table {name!r} is not available under {tables_dir}") from exc


def null_tokens(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Exact null tokens become SQL null in every string column; other columns unchanged."""
    cols = [
        null_token(F.col(f"`{f.name}`"), rules).alias(f.name)
        if isinstance(f.dataType, StringType) else F.col(f"`{f.name}`")
        for f in df.schema.fields
    ]
    return df.select(*cols)


def is_internal(name: str) -> bool:
    return name.startswith("__")


def strip_internal(df: DataFrame) -> DataFrame:
    """Drop columns whose name starts with two underscores."""
    keep = [F.col(f"`{c}`") for c in df.columns if not is_internal(c)]
    return df.select(*keep)


def read_table(spark: SparkSession, tables_dir: str, name: str, *, clean: bool = True,
               keep_internal: bool = False, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """A table as the job sees it: null tokens as null and internal columns dropped."""
    df = read_raw(spark, tables_dir, name)
    if not keep_internal:
        df = strip_internal(df)
    return null_tokens(df, rules) if clean else df


def arrival_order(df: DataFrame) -> Column:
    """``_ord`` as a 64-bit integer, whether the table stores it as a number or as text."""
    dtype = dict(df.dtypes).get("_ord")
    if dtype is None:
        return F.lit(None).cast("bigint")
    if dtype in ("bigint", "int", "smallint", "tinyint"):
        return F.col("_ord").cast("bigint")
    return parse_int(F.col("_ord"))


def table_exists(spark: SparkSession, tables_dir: str, name: str) -> bool:
    try:
        read_raw(spark, tables_dir, name)
        return True
    except MissingTableError:
        return False


class Columns:
    """Exact-name access to a DataFrame's columns.

    Spark resolves names case-insensitively, so ``Name0`` and ``name0`` in one table are
    ambiguous. When that happens the columns are renamed by position first; lookups by
    exact source spelling then still work.
    """

    def __init__(self, df: DataFrame):
        names = df.columns
        lowered = [n.lower() for n in names]
        if len(set(lowered)) == len(lowered):
            self.df = df
            self._ref = {n: n for n in names}
        else:
            positional = [f"_pos{i}_{n}" for i, n in enumerate(names)]
            self.df = df.toDF(*positional)
            self._ref = dict(zip(names, positional))
        self.names: list[str] = list(names)
        self._types = dict(self.df.dtypes)

    def has(self, name: str) -> bool:
        return name in self._ref

    def dtype(self, name: str) -> str:
        """Spark type name (``bigint``, ``string`` ...) of a source column."""
        return self._types[self._ref[name]]

    def col(self, name: str) -> Column:
        return F.col(f"`{self._ref[name]}`")

    def present(self, spellings: Iterable[str]) -> list[str]:
        return [s for s in spellings if s in self._ref]

    def first_present(self, spellings: Iterable[str]) -> str | None:
        found = self.present(spellings)
        return found[0] if found else None

    def first_non_empty(self, spellings: Sequence[str]) -> Column:
        """First non-empty value among the spellings the table has; null if none."""
        return first_non_empty(self.col(s) for s in self.present(spellings))

    def get(self, name: str, dtype: str = "string") -> Column:
        """The column if present, else a typed null."""
        return self.col(name) if self.has(name) else F.lit(None).cast(dtype)

    def passthrough(self, exclude: Iterable[str] = ()) -> list[Column]:
        """Every column under its source name, skipping names taken twice ignoring case."""
        skip = set(exclude)
        seen: set[str] = set()
        out = []
        for n in self.names:
            if n in skip or n.lower() in seen:
                continue
            seen.add(n.lower())
            out.append(self.col(n).alias(n))
        return out
