"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes (spark, docs, tables_dir) and works on all that the one before it kept. All
but the last return the columns of ``docs``, whatever they are; the stages need ``doc_id``, which is
unique and not null, ``text`` and, for the languages, ``lang``. An empty table passes through all stages. ``run`` writes every stage's result to the
shared work folder and reads it back for the next, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcomply.llm.byte_bpe import encode_and_decode
from fleetcomply.llm.decontamination import find_contamination
from fleetcomply.llm.jaccard_groups import jaccard_components
from fleetcomply.llm.language_id import UNDETERMINED, identify_languages, learn_profiles
from fleetcomply.llm.line_dedup import dedup_lines
from fleetcomply.llm.queries import vocabulary
from fleetcomply.session import fresh_dir, materialize
from fleetcomply.sources.tables import read_raw


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a language: no text, no letter, or nothing like any known one.

    Null and empty texts go. A document that is equally like two languages stays. Without any labelled
    document no language is known, and all documents go.
    """
    found = identify_languages(docs, learn_profiles(docs, F.lit(True)))
    rejected = found.where((F.col("lang_pred") == UNDETERMINED) | (F.col("score") == 0)).select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def drop_common_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep lines that ten or more documents hold in the first of them only; drop documents left empty.

    The first document is the one with the smallest id. Null, empty and blank texts go. ``n_chars`` is
    counted anew where there is such a column.
    """
    kept = dedup_lines(docs, keep_first=True).where(F.col("kept_text").rlike(r"\S")).select("doc_id", "kept_text")
    text = kept["kept_text"]
    changed = {"text": text} | {f.name: F.length(text).cast(f.dataType) for f in docs.schema if f.name == "n_chars"}
    return docs.join(kept, docs["doc_id"] == kept["doc_id"]).select(
        *[changed.get(c, docs[c]).alias(c) for c in docs.columns])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Null and blank texts are like no other and stay.
    """
    groups = jaccard_components(docs, fresh_dir(spark, "jaccard"))
    copies = groups.where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold half or more of a benchmark item; null and empty texts hold none."""
    leaks = find_contamination(docs, read_raw(spark, tables_dir, "benchmark")).select("doc_id")
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, with their number and that of the bytes that they decode to.

    A null or empty text has no tokens.
    """
    decoded = encode_and_decode(docs, vocabulary("byte_bpe_multi_50k.tiktoken"))
    return decoded.select("doc_id", "token_ids", F.size("token_ids").alias("n_tokens"),
                          F.octet_length("decoded").alias("n_bytes"))


STAGES = [
    ("language", keep_known_languages),
    ("common lines", drop_common_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the last one's result."""
    docs, work = read_raw(spark, tables_dir, "documents"), fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, tables_dir), f"{work}/stage-{number}")
    return docs
