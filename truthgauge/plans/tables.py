"""Creation of the stored tables."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..schemas import STORED_TABLES
from ..session import store_dir
from ..sources.tables import SnapshotStore, table_path


def ensure_tables(store: SnapshotStore) -> list[str]:
    """Create each stored table (empty, with its schema) when it does not exist.
    Returns the names that were created."""
    created = []
    for name, schema in STORED_TABLES.items():
        if not store.exists(name):
            store.write(name, store.spark.createDataFrame([], schema))
            created.append(name)
    return created


def table_overview(store: SnapshotStore, spark: SparkSession, base: str) -> DataFrame:
    """One row per stored table: its committed version and declared columns, and how
    the delivered table of the same name under ``base`` conforms (rows, missing and
    extra columns, columns whose type differs)."""
    rows = []
    for name, schema in STORED_TABLES.items():
        declared = {f.name: f.dataType for f in schema.fields}
        try:
            delivered = spark.read.parquet(table_path(base, name))
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            delivered = None
        if delivered is None:
            rows.append((name, store.current_version(name), ", ".join(declared), None, None, None, None))
            continue
        found = {f.name: f.dataType for f in delivered.schema.fields}
        missing = [c for c in declared if c not in found]
        extra = [c for c in found if c not in declared]
        retyped = [c for c in declared if c in found and found[c] != declared[c]]
        rows.append((name, store.current_version(name), ", ".join(declared), delivered.count(),
                     ", ".join(missing), ", ".join(extra), ", ".join(retyped)))
    schema = T.StructType([T.StructField("table", T.StringType()), T.StructField("version", T.IntegerType()),
                           T.StructField("columns", T.StringType()), T.StructField("delivered_rows", T.LongType()),
                           T.StructField("missing_columns", T.StringType()),
                           T.StructField("extra_columns", T.StringType()),
                           T.StructField("retyped_columns", T.StringType())])
    return spark.createDataFrame(rows, schema)


def create_tables(spark: SparkSession, base: str) -> DataFrame:
    """Create the stored tables (empty, with their schemas) under the session's store
    folder when absent, and report how the tables delivered under ``base`` conform."""
    store = SnapshotStore(spark, f"{store_dir(spark)}/tables")
    ensure_tables(store)
    return table_overview(store, spark, base)
