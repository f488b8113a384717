"""Fixed-schema readers for the input tables.

Each table is one Parquet dataset named ``<name>.parquet`` inside a data
folder.  Reading with the declared schema skips inference and keeps column
pruning and predicate pushdown intact: only the columns a job selects are
decoded, and comparisons on plain columns reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cancelscope.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its fixed schema."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def nan_to_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """Turn NaN into SQL NULL so that missing values are handled one way."""
    return df.withColumns(
        {c: F.when(F.isnan(F.col(c)), F.lit(None)).otherwise(F.col(c)) for c in columns}
    )


def _is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, asked of the path's own Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def read_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of one Parquet table with a fixed schema.

    A table stored as a folder is watched as it is: every new part file is
    a new input.  A table stored as one file is watched through its parent
    folder, limited to that file name, since the streaming file source only
    lists folders.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = path.rstrip("/")
    if _is_directory(spark, path):
        return reader.parquet(path)
    parent, _, name = path.rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(parent or ".")
