"""Reading the stored tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from oddsflow.schemas import TABLE_DDL


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored Parquet table by name, with its declared schema.

    Declaring the schema avoids a footer-inference pass and pins column types;
    Catalyst still prunes columns and pushes filters into the Parquet scan.
    """
    return spark.read.schema(TABLE_DDL[name]).parquet(table_path(tables_dir, name))


def book_a_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "book_a_offers")


def book_b_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "book_b_offers")


def market_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "market_aliases")


def bookmakers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bookmakers")


def api_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "api_payloads")


def events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "events")

