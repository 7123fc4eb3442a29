"""The operators applied to the tables of a folder, with the parameters used in production.

Each function takes (spark, tables_dir), covers the whole table and returns the full result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcomply.llm import (byte_bpe, decontamination, embedding_dedup, infilling, jaccard_groups, language_id,
                             language_model, lexical_search, licences, line_dedup, repeated_passages, token_files,
                             vector_search)
from fleetcomply.session import fresh_dir
from fleetcomply.sources.tables import read_raw

END_OF_DOCUMENT = 2


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def split_of(docs: DataFrame, parts: int) -> Column:
    """A part from 0 to ``parts`` - 1 for each document, by its id alone."""
    return F.crc32(docs["doc_id"].cast("string").cast("binary")) % parts


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents carry a licence notice, and where it stands."""
    return licences.find_licences(read_raw(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold half or more of a benchmark item, in whatever order."""
    return decontamination.find_contamination(read_raw(spark, tables_dir, "documents"),
                                              read_raw(spark, tables_dir, "benchmark"))


def token_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents to files of equal-length token sequences; checksums as read back."""
    index = token_files.write_token_files(
        read_raw(spark, tables_dir, "documents"), vocabulary("byte_bpe_50k.json"),
        fresh_dir(spark, "token-files"), end_id=END_OF_DOCUMENT)
    return token_files.read_token_digests(index)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word runs."""
    return jaccard_groups.jaccard_components(
        read_raw(spark, tables_dir, "documents"), fresh_dir(spark, "jaccard"), shingle_words=3, percent=90)


def passages_in_several_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with a passage that another document has too, and which of them keeps it."""
    return repeated_passages.repeated_passages(read_raw(spark, tables_dir, "documents"),
                                               fresh_dir(spark, "passages"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's language, learned from the labelled documents outside the held-out fifth."""
    docs = read_raw(spark, tables_dir, "documents")
    held_out = split_of(docs, 5) == 0
    profiles = language_id.learn_profiles(docs, ~held_out)
    found = language_id.identify_languages(docs, profiles)
    return found.select("doc_id", (split_of(found, 5) == 0).alias("held_out"), "lang_pred", "score")


def document_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's log probability under a model learned from six sevenths of them."""
    docs = read_raw(spark, tables_dir, "documents")
    scored = language_model.score_texts(docs, training=split_of(docs, 7) != 2, tuning=split_of(docs, 21) == 3,
                                        work=fresh_dir(spark, "language-model"))
    return scored.withColumn("held_out", split_of(scored, 7) == 2)


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings of one label whose cosine is 0.93 or more."""
    return embedding_dedup.embedding_components(read_raw(spark, tables_dir, "embeddings"),
                                                fresh_dir(spark, "embeddings"))


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents and decode them again; digests of the ids and the decoded bytes."""
    return byte_bpe.round_trip_digests(read_raw(spark, tables_dir, "documents"),
                                       vocabulary("byte_bpe_multi_50k.tiktoken"))


def documents_without_common_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop lines that ten or more documents hold; counts and a digest of what stays."""
    kept = line_dedup.dedup_lines(read_raw(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def documents_for_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item's words best."""
    return lexical_search.rank_documents(read_raw(spark, tables_dir, "documents"),
                                         read_raw(spark, tables_dir, "benchmark"), fresh_dir(spark, "lexical-search"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For one embedding in twenty, the twenty others with the highest inner products."""
    return vector_search.highest_products(read_raw(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0,
                                          fresh_dir(spark, "vector-search"))


def infilling_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document as a fill-in-the-middle example: lengths, and digests of it and of the text restored."""
    made = infilling.fill_in_middle(read_raw(spark, tables_dir, "documents"))
    restored = infilling.restore_text(F.col("output"), F.col("form"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored, 256).alias("restored_sha256"))
