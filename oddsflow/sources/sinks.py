"""Stored datasets between the stages: raw batches, quotes, snapshots, exports.

Every write names its layout explicitly and every read declares its schema.
Inputs are never deleted; replacing a dataset is an overwrite of exactly its
own folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsflow.schemas import MARKET_ALIASES_DDL, OPPORTUNITY_DDL, QUARANTINE_DDL, QUOTE_DDL

# Raw offers per file, as the crawler batches them.
RAW_BATCH_SIZE = 50


# Spark writes milliseconds unless told otherwise.
MICROSECONDS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# In a local or mounted folder Hadoop adds a checksum file to each file and starts a process to set the
# permissions of either, which takes longer than writing a small batch.  These options leave out the
# checksum files; other file systems ignore them.
PLAIN_LOCAL_FILES = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": "true"}


def source_folder(root: str, source: str) -> str:
    """The folder holding one bookmaker's part of a per-source dataset."""
    return os.path.join(root, f"source={source}")


def write_raw_batches(offers: DataFrame, root: str, source: str,
                      batch_size: int = RAW_BATCH_SIZE) -> None:
    """Append raw offers as UTF-8 JSON Lines, at most ``batch_size`` per file, with their time of landing.

    The folder is a landing folder: incremental runs read it as it is.
    """
    (offers.withColumn("landed_at", F.current_timestamp())
     .write.mode("append").option("maxRecordsPerFile", batch_size).option("timestampFormat", MICROSECONDS)
     .options(**PLAIN_LOCAL_FILES).json(source_folder(root, source)))


def read_raw_offers(spark: SparkSession, root: str, source: str, ddl: str) -> DataFrame:
    """Read one bookmaker's raw offer folder with its declared schema."""
    return spark.read.schema(ddl).json(source_folder(root, source))


def write_quotes(quotes: DataFrame, root: str, source: str) -> None:
    """Replace one bookmaker's stored quotes and leave the others untouched.

    The folder itself is overwritten (not a dynamic partition overwrite), so a
    run that produced no quotes empties the folder instead of leaving stale odds.
    """
    quotes.drop("source").write.mode("overwrite").json(source_folder(root, source))


def read_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Read every bookmaker's stored quotes as one relation (``source`` from the folder)."""
    return spark.read.schema(QUOTE_DDL).json(root)


def write_opportunities(opportunities: DataFrame, path: str) -> None:
    """Replace the stored opportunity snapshot."""
    opportunities.write.mode("overwrite").json(path)


def read_opportunities(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored opportunity snapshot with its declared schema."""
    return spark.read.schema(OPPORTUNITY_DDL).json(path)


def write_export(packed: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write packed JSON-array lines as text; by default fail if the target exists."""
    packed.select("json").write.mode(mode).text(path)


def write_quarantine(rows: DataFrame, path: str) -> None:
    """Append set-aside rows, with their reason, to a quarantine table."""
    rows.write.mode("append").parquet(path)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(QUARANTINE_DDL).parquet(path)


def write_aliases(aliases: DataFrame, path: str) -> None:
    """Replace a stored alias table."""
    aliases.select("source", "label", "criteria").write.mode("overwrite").parquet(path)


def read_aliases(spark: SparkSession, path: str) -> DataFrame:
    """A stored alias table; every job that takes aliases accepts it."""
    return spark.read.schema(MARKET_ALIASES_DDL).parquet(path)
