"""The document operators applied to the tables of a folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.clustering import cluster_vectors
from panelcast.llm.common import documents, words
from panelcast.llm.decontaminate import find_contamination
from panelcast.llm.languages import identify_languages
from panelcast.llm.licences import NAMES, find_licences
from panelcast.llm.line_runs import delete_repeated_runs
from panelcast.llm.mixing import mix_sources
from panelcast.llm.near_duplicates import near_duplicate_groups
from panelcast.llm.passages import BYTES, WORDS, remove_repeated_passages
from panelcast.llm.personal_data import KINDS, find_personal_data, listed
from panelcast.llm.quality import judge_quality, labelled
from panelcast.llm.resampling import resample_towards
from panelcast.llm.token_files import read_token_files, write_token_files
from panelcast.session import run_dir

#: The id that ends every document in the token files.
END_ID = 2


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space."""
    return F.size(words(text))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token ids and return each one's place, length and checksum."""
    return encoded(spark, documents(spark, data_dir))


def encoded(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Write ``docs`` to a new token table and read place, length and checksum back from it."""
    path = run_dir(spark, "token_files")
    write_token_files(docs, path, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", END_ID)
    return read_token_files(spark, path).drop("ids")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of 150% of the corpus takes from every document."""
    mixed = mix_sources(documents(spark, data_dir), word_count(F.col("text")))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).alias("taken"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of 35 or more words that occur anywhere else."""
    return remove_repeated_passages(documents(spark, data_dir), WORDS, 35, earlier=False).select(
        "doc_id", F.col("n_units").alias("n_words"), "n_removed", "kept_sha256")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the strings of 50 or more bytes that an earlier one holds."""
    return remove_repeated_passages(documents(spark, data_dir), BYTES, 50, earlier=True).select(
        "doc_id", F.col("n_units").alias("n_bytes"), "n_removed", "n_spans", "kept_sha256")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out of the learning."""
    docs = documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    return identify_languages(docs, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without its personal data, with counts and places of what was replaced."""
    found = find_personal_data(documents(spark, data_dir))

    def of_kind(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    counts = [of_kind(k).alias(f"n_{KINDS[k]}") for k in range(4)]
    base = F.filter("spans", lambda s: s["kind"] < 4)
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"), F.col("clean").alias("text"))


def repeated_line_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the runs of three lines or 50 words that occur earlier."""
    return delete_repeated_runs(documents(spark, data_dir)).select(
        "doc_id", "n_lines", "n_removed", "text")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and the quality verdict of every document."""
    labels = labelled(spark.read.parquet(f"{data_dir}/labels.parquet"))
    return judge_quality(documents(spark, data_dir), **labels).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "llr")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that stand in a passage of a benchmark item, and the items."""
    found = find_contamination(documents(spark, data_dir),
                               spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        "contaminated")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document: 3-word shingles, similarity 0.85 or more."""
    return near_duplicate_groups(documents(spark, data_dir), width=3, percent=85)


def target_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw 5% of the documents, preferring those that resemble the benchmark's texts."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return resample_towards(documents(spark, data_dir), benchmark).drop("n_words")


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight clusters of the embeddings, with every vector's distance to its centroid."""
    found = cluster_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.withColumn("centroid_sha256", digest).drop("centroid")


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named or quoted in every document, and where the common names stand."""
    def labels(places: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(
            F.transform(places, lambda m: m["label"]))), ",")

    names = F.filter("licences", lambda m: m["notice"] < len(NAMES))
    starts = F.transform(F.col("names"), lambda m: m["start"])
    shares = F.transform("licences", lambda m: m["share"])
    return find_licences(documents(spark, data_dir)).withColumn("names", names).select(
        "doc_id", "n_words", F.size("names").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(F.col("names")).alias("base_labels"), labels(F.col("licences")).alias("labels"),
        F.coalesce(F.array_max(shares), F.lit(0.0)).alias("score"))
