"""The four quality gates, applied in order; a record gets only its first failing reason.

Gates one to three are row-local expressions. Gate four (duplicate upsert keys) is
global over the run: it counts the survivors of the first three gates per
``externalId`` with a grouped count, which Spark combines map-side, and joins the
keys seen more than once back to the records. A hot key therefore costs one partial
count per map task, not one task holding every record of that key, and only keys of
surviving records take part, so rejected rows with a null key never pile up in one
partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcomply.config import (
    DEFAULT_RULES,
    REASON_DUPLICATE_EXTERNAL,
    REASON_EMPTY_APPLIST,
    REASON_MISSING_EXTERNAL,
    REASON_MISSING_PERSONNEL,
    Rules,
)
from fleetcomply.functions.text import is_blank


def first_three_reasons(rules: Rules = DEFAULT_RULES) -> Column:
    """Reason from gates one to three, or null when the record passes them."""
    return (F.when(is_blank(F.col("personnelId")), F.lit(REASON_MISSING_PERSONNEL))
            .when(F.coalesce(F.size("appList"), F.lit(0)) <= 0, F.lit(REASON_EMPTY_APPLIST))
            .when(F.col("externalId").isNull() | F.col("externalId").isin(*rules.missing_external_ids),
                  F.lit(REASON_MISSING_EXTERNAL)))


def duplicate_ids(prechecked: DataFrame) -> DataFrame:
    """externalId and records: keys carried by more than one survivor of gates one to three."""
    return (prechecked.where(F.col("_pre").isNull())
            .groupBy("externalId").agg(F.count(F.lit(1)).alias("records"))
            .where(F.col("records") > 1))


def tag_rejections(payloads: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Payloads plus ``rejection_reason`` (null when the record is accepted).

    One left join decides gate four. Survivors of gates one to three join on their key;
    records already rejected join on a hash of their own content under another prefix,
    which matches nothing and spreads them over all partitions, so records without a
    key never gather in one task.
    """
    cols = list(payloads.columns)
    pre = payloads.withColumn("_pre", first_three_reasons(rules))
    dups = duplicate_ids(pre).select(F.concat(F.lit("k"), F.col("externalId")).alias("_k"),
                                     F.lit(True).alias("_dup"))
    spread = F.concat(F.lit("r"), F.xxhash64(*[F.col(c) for c in cols]).cast("string"))
    keyed = pre.withColumn("_k", F.when(F.col("_pre").isNull(),
                                        F.concat(F.lit("k"), F.col("externalId")))
                           .otherwise(spread))
    reason = F.coalesce(F.col("_pre"), F.when(F.col("_dup"), F.lit(REASON_DUPLICATE_EXTERNAL)))
    return keyed.join(dups, "_k", "left").select(*cols, reason.alias("rejection_reason"))


def accepted(tagged: DataFrame) -> DataFrame:
    return tagged.where(F.col("rejection_reason").isNull()).drop("rejection_reason")


def rejected(tagged: DataFrame) -> DataFrame:
    return tagged.where(F.col("rejection_reason").isNotNull())


def rejected_by(tagged: DataFrame, reason: str) -> DataFrame:
    return tagged.where(F.col("rejection_reason") == F.lit(reason))
