"""From raw documents to token files: five stages, each written before the next one reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.common import attach, documents, written
from panelcast.llm.decontaminate import find_contamination
from panelcast.llm.mixing import mix_sources, take_copies
from panelcast.llm.near_duplicates import near_duplicate_groups
from panelcast.llm.quality import judge_quality, labelled
from panelcast.llm.queries import encoded, word_count


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    labels = labelled(spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return judge_quality(docs, **labels).filter("kept").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: 5-word shingles, similarity 0.8 or more."""
    dropped = near_duplicate_groups(docs).filter("NOT kept").select(
        "doc_id", F.lit(True).alias("_dropped")).distinct()
    return attach(docs, dropped, "dropped_copies").filter("_dropped IS NULL").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of a benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return find_contamination(docs, benchmark).filter("NOT contaminated").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources meet their target weights."""
    return take_copies(docs, mix_sources(docs, word_count(F.col("text")))).select(docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of the mixed corpus: place, length and checksum of every document."""
    return encoded(spark, docs)


STAGES = [
    ("quality rules", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder and return the last one's result."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
