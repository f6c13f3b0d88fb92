"""Catalog tables: create or replace, load and drop managed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.session import PARQUET_COMPRESSION


def ensure_database(spark: SparkSession, database: str, root: str) -> None:
    """Create the database if missing, with its tables under ``root``.

    The location carries the application id: with a session-scoped catalog a
    new application never meets table folders left by an earlier one.
    """
    app = spark.sparkContext.applicationId
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:db) LOCATION :loc",
        args={"db": database, "loc": f"{root.rstrip('/')}/{database}-{app}"},
    )


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a table if it exists; the name is bound, never spliced into SQL."""
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", args={"name": name})


def save_table(spark: SparkSession, df: DataFrame, name: str) -> None:
    """Create or replace a managed table: drop the old one, then write."""
    drop_table(spark, name)
    df.write.mode("overwrite").option("compression", PARQUET_COMPRESSION).saveAsTable(name)


def load_table(spark: SparkSession, name: str) -> DataFrame:
    """Scan a catalog table."""
    return spark.table(name)
