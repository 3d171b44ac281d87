"""Tables as parquet files or folders under a base path, and versioned snapshots.

A stored table that a job rewrites (the price table, the actuals, the audit log)
lives in ``<root>/<table>/v=<n>``. A job writes version n + 1 next to the one it
reads and never overwrites the version being read; a version counts once Spark
has committed it (``_SUCCESS`` marker). Readers take the newest committed one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Scan ``<base>/<name>.parquet``, optionally projected to ``columns``."""
    df = spark.read.parquet(table_path(base, name))
    return df.select(*columns) if columns else df


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str],
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              partitions: int | None = None) -> DataFrame:
    """Read a table over JDBC (the user supplies the driver jar and properties).

    With ``partition_column`` and its bounds the read is split into ``partitions``
    parallel range queries instead of one connection reading everything.
    """
    if partition_column is not None:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                               numPartitions=partitions or 1, properties=properties)
    return spark.read.jdbc(url, table, properties=properties)


def run_query(spark: SparkSession, sql: str, args: dict | None = None) -> DataFrame:
    """Ad-hoc SQL over the registered tables and views, with named parameters."""
    return spark.sql(sql, args=args) if args else spark.sql(sql)


def register_tables(spark: SparkSession, base: str, names: Sequence[str]) -> None:
    """Register each table of ``base`` as a temporary view under its own name."""
    for name in names:
        read_table(spark, base, name).createOrReplaceTempView(name)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller wrote itself and no longer reads."""
    fs, folder = _fs(spark, path)
    fs.delete(folder, True)


def _committed_versions(spark: SparkSession, table_dir: str) -> list[int]:
    fs, root = _fs(spark, table_dir)
    if not fs.exists(root):
        return []
    versions = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v="):
            try:
                v = int(name[2:])
            except ValueError:
                continue
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                versions.append(v)
    return sorted(versions)


class SnapshotStore:
    """Versioned parquet tables under ``root`` (a shared folder on a cluster)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def current_version(self, name: str) -> int | None:
        versions = _committed_versions(self.spark, self.table_dir(name))
        return versions[-1] if versions else None

    def exists(self, name: str) -> bool:
        return self.current_version(name) is not None

    def read(self, name: str) -> DataFrame:
        v = self.current_version(name)
        if v is None:
            raise FileNotFoundError(f"no committed snapshot of {name} under {self.root}")
        return self.spark.read.parquet(f"{self.table_dir(name)}/v={v}")

    def write(self, name: str, df: DataFrame) -> int:
        """Commit ``df`` as the next version and return its number."""
        v = (self.current_version(name) or 0) + 1
        fs, path = _fs(self.spark, f"{self.table_dir(name)}/v={v}")
        while fs.exists(path):
            v += 1
            fs, path = _fs(self.spark, f"{self.table_dir(name)}/v={v}")
        df.write.mode("errorifexists").parquet(f"{self.table_dir(name)}/v={v}")
        return v

    def append(self, name: str, df: DataFrame) -> int:
        """Append rows to the current version (new files only; nothing is rewritten).

        Files appear one after the other when the job commits, so a reader can see a
        part of them while that lasts.
        """
        v = self.current_version(name)
        if v is None:
            return self.write(name, df)
        df.write.mode("append").parquet(f"{self.table_dir(name)}/v={v}")
        return v
