"""From raw documents to training shards: language, copies, benchmarks, mixture, shards.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame.  ``run`` writes every
stage's result as Parquet in the shared folder and reads it again for the next, so a lost
executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oddsflow.llm.decontamination import find_contamination
from oddsflow.llm.labelled import held_out, labelled_sample
from oddsflow.llm.language import UNKNOWN, detect_language, fit_languages
from oddsflow.llm.mixing import mixed_documents
from oddsflow.llm.near_duplicates import near_duplicate_groups
from oddsflow.llm.queries import stored
from oddsflow.llm.sharding import shard_documents
from oddsflow.session import fresh_run_dir


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a learned language; texts without a letter go."""
    labels = docs.where(~held_out(F.col("doc_id"))).select("doc_id", F.col("lang").alias("label"))
    model = fit_languages(labelled_sample(labels, docs.select("doc_id", "text"), per_label=40))
    return detect_language(docs, model, "_language").where(F.col("_language.lang") != UNKNOWN).drop("_language")


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of near-copies the one with the smallest id, and of rows that repeat an id one row.

    Documents without id cannot be told apart by it and all stay.
    """
    copies = near_duplicate_groups(docs).where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    # The window's keys extend the join's, so the texts move once for both.
    nameless = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
    own = Window.partitionBy("doc_id", "_nameless").orderBy(F.xxhash64("text"))
    return (docs.withColumn("_nameless", nameless).join(copies, "doc_id", "left_anti")
            .withColumn("_row", F.row_number().over(own)).where("_row = 1").drop("_row", "_nameless"))


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of which benchmark passages make up less than a twentieth.

    Null and empty texts have no passages and stay; repeated rows are judged alike.
    """
    whole = docs.select(F.struct("*").alias("document"), "text")
    return find_contamination(whole, stored(spark, tables_dir, "benchmark")).where(~F.col("contaminated")).select("document.*")


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them.

    Null and empty texts have no words to take and go; a null source is a source like any other.
    """
    return mixed_documents(docs)


def training_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with their ``shard`` and ``slot``, in shards of equal bytes.

    Null texts count as one byte; equal texts share a shard where that keeps the shards equal.
    """
    return shard_documents(docs)


STAGES = [
    ("language", known_languages),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", free_of_benchmarks),
    ("source mix", mixed_sources),
    ("shards", training_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the stored documents."""
    folder = fresh_run_dir(spark, "corpus_pipeline")
    docs = stored(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
