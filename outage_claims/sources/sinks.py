"""Writing records and reading posted forms or live tables.

Parquet folders are the default store.  A live relational source or target
is reached through Spark's JDBC data source; posted correction forms can
arrive as CSV or JSON files, always read with the declared all-text schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from outage_claims.sources.schemas import CORRECTIONS, TICKETS


def write_records(records: DataFrame, path: str, mode: str = "append") -> None:
    """Append (or overwrite) compensation records in a Parquet folder."""
    records.select(*TICKETS.fieldNames()).write.mode(mode).parquet(path)


def write_records_jdbc(records: DataFrame, url: str, table: str, properties: dict[str, str],
                       mode: str = "append", batch_size: int = 10_000) -> None:
    """Write compensation records to a relational table in parallel batches."""
    (
        records.select(*TICKETS.fieldNames()).write.mode(mode)
        .option("batchsize", batch_size)
        .jdbc(url, table, properties=properties)
    )


def read_jdbc(spark: SparkSession, url: str, query: str, properties: dict[str, str],
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              partitions: int = 1) -> DataFrame:
    """Read the result of a query from a relational source.

    With ``partition_column`` and bounds the read is split into
    ``partitions`` parallel range queries instead of one connection.
    """
    reader = spark.read.format("jdbc").option("url", url).options(**properties)
    if partition_column:
        reader = (
            reader.option("dbtable", f"({query}) q")
            .option("partitionColumn", partition_column)
            .option("lowerBound", lower).option("upperBound", upper)
            .option("numPartitions", partitions)
        )
    else:
        reader = reader.option("query", query)
    return reader.load()


def read_posted_forms(spark: SparkSession, path: str, fmt: str = "csv",
                      timestamp_format: str | None = None) -> DataFrame:
    """Read posted correction pages from CSV (with header) or JSON files, all fields as text.

    ``timestamp_format`` is the pattern of ``posted_at`` in the files when it
    differs from Spark's default.
    """
    reader = spark.read.schema(CORRECTIONS)
    if timestamp_format:
        reader = reader.option("timestampNTZFormat", timestamp_format)
    if fmt == "csv":
        return (
            reader.option("header", True)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path)
        )
    if fmt == "json":
        return reader.json(path)
    raise ValueError(f"unsupported format {fmt!r}")
