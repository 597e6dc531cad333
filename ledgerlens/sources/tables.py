"""Catalog tables and folders of Parquet tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base>/<name>.parquet``.

    Parquet keeps column pruning and filter pushdown: later projections and
    predicates reach the scan.
    """
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table by its (possibly qualified) name."""
    return spark.read.table(name)


def sql_extract(spark: SparkSession, sql: str) -> DataFrame:
    """Run a Spark SQL query and return its result as a DataFrame."""
    return spark.sql(sql)


def overwrite_table(df: DataFrame, name: str, fmt: str = "parquet", path: str | None = None) -> None:
    """Replace catalog table ``name`` with ``df``: old rows and columns are gone.

    ``path`` makes the table external at that location.  Spark refuses to
    overwrite a table that the same query reads; write such results to a new
    table instead.
    """
    writer = df.write.format(fmt).mode("overwrite")
    if path is not None:
        writer = writer.option("path", path)
    writer.saveAsTable(name)


def table_location(spark: SparkSession, name: str) -> str:
    """The folder that holds catalog table ``name``."""
    details = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").filter("col_name = 'Location'")
    return details.first()["data_type"]


def switch_table(df: DataFrame, name: str) -> None:
    """Replace the rows of the unpartitioned catalog table ``name`` with ``df``, which may read that table.

    ``df`` has the table's columns.  It is written to a new folder beside the
    present one, and then the table's location changes in one step: readers
    see all old rows or all new ones, also if the job fails.  The old folder
    stays for readers that still use it.
    """
    spark = df.sparkSession
    path = f"{table_location(spark, name).rstrip('/').rsplit('/', 1)[0]}/{name.split('.')[-1].strip('`')}-{uuid.uuid4().hex}"
    df.write.format(spark.sql(f"DESCRIBE TABLE EXTENDED {name}").filter("col_name = 'Provider'").first()["data_type"]).save(path)
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
    spark.catalog.refreshTable(name)


def overwrite_path(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace the table stored at ``path`` with ``df``."""
    df.write.format(fmt).mode("overwrite").save(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (possibly remote) file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)
