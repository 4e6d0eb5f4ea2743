"""Readers for the input tables, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from outage_claims.sources import schemas


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` under a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the five input tables with its declared schema."""
    return spark.read.schema(schemas.BY_TABLE[name]).parquet(table_path(tables_dir, name))


def read_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tickets")


def read_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "product_catalogue")


def read_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "corrections")


def read_search_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "search_requests")


def read_report_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "report_runs")
