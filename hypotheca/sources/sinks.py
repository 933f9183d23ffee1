"""Writing results: monthly partitions, whole-table replacement, and stage
tables that cut a long lineage."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from hypotheca.session import new_work_dir

# Names the run that wrote a row; in a month without rows, one row with NO_ROWS keeps the month in place.
WRITTEN_BY = "_written_by"
NO_ROWS = "no rows"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write a stage result as Parquet under the cluster's shared folder and
    read it back, so later steps start from the stored table: the plan stays
    small, the stage is computed once, and a lost executor recomputes only
    from the stored files."""
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def store_version(df: DataFrame, path: str) -> DataFrame:
    """Add ``df`` as the newest version of the table at ``path``; returns what is stored.

    Every version is a folder of its own, which counts once Spark has marked it complete.
    So readers see the old version until the new one is whole, and a failed write
    leaves the old one in place. Old versions are kept."""
    done = _complete_versions(df.sparkSession, path)
    df.write.mode("errorifexists").parquet(f"{path}/{max(done, default=0) + 1:08d}-{uuid.uuid4().hex[:8]}")
    return latest_version(df.sparkSession, path)


def _complete_versions(spark: SparkSession, path: str) -> dict[int, str]:
    """Folder per version number; a version counts when it has Spark's mark of success."""
    jvm = spark._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{path}/*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    folders = sorted(status.getPath().getParent().toString() for status in found or [])
    return {int(folder.rsplit("/", 1)[1].split("-")[0]): folder for folder in folders}


def latest_version(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """The newest complete version of a table stored by ``store_version``, or an earlier one by number."""
    versions = _complete_versions(spark, path)
    return spark.read.parquet(versions[max(versions) if version is None else version])


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Replace a stored table as a whole; returns what is stored."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_partitions(df: DataFrame, path: str, partition: str) -> DataFrame:
    """Replace the partitions that ``df`` has rows for (a month, a vintage, a
    file) and leave all others; returns the whole stored table."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition).parquet(path))
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def read_months(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """A table stored by ``replace_months``. A filter on its month prunes to the
    months' folders; columns that a month was stored without are NULL there."""
    schema = spark.createDataFrame([], schema).schema
    stored = spark.read.schema(StructType([*schema.fields]).add(WRITTEN_BY, StringType())).parquet(path)
    return stored.where(~F.col(WRITTEN_BY).eqNullSafe(F.lit(NO_ROWS))).select(*schema.names)


def stored_months(spark: SparkSession, path: str, column: str) -> list[dt.date]:
    """The months stored at ``path``, also those without rows, in order."""
    try:
        months = spark.read.schema(f"{column} date, {WRITTEN_BY} string").parquet(path).select(column).distinct()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return sorted(row[0] for row in months.collect() if row[0])  # one row per month


def replace_months(df: DataFrame, path: str, column: str, months: Iterable[dt.date] | None = None,
                   since: dt.date | None = None) -> DataFrame:
    """Replace months of a stored table and leave all others; returns the whole table.

    Replaced are the named ``months``, or every month from ``since`` on, or all. A
    month for which ``df`` has no rows any more is empty afterwards."""
    spark = df.sparkSession
    if months is not None:
        months = list(months)
        df = df.where(F.col(column).isin(months))
    else:
        months = [m for m in stored_months(spark, path, column) if since is None or m >= since]
        df = df if since is None else df.where(F.col(column) >= F.lit(since))

    def write(rows: DataFrame) -> None:
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path))

    run = uuid.uuid4().hex
    write(df.withColumn(WRITTEN_BY, F.lit(run)))
    # Only months with rows have been written; what the other ones held before goes now.
    names = spark.read.schema(f"{column} date, {WRITTEN_BY} string").parquet(path).where(F.col(WRITTEN_BY) == run)
    written = {row[0] for row in names.select(column).distinct().collect()} if months else set()
    empty = [(m, NO_ROWS) for m in months if m not in written]
    if empty:
        write(spark.createDataFrame(empty, f"{column} date, {WRITTEN_BY} string"))
    return read_months(spark, path, df.schema)
