"""Exactly-once ingestion of ESMA loan records as their files land.

The stream reads the landing folder with a declared all-text schema. Each
micro-batch:

* sends records that do not fit (no part key, no load time, or a file name
  under neither naming scheme) to a quarantine table;
* merges the rest with what the target holds for the same files and replaces
  those files' partitions: one row per (file, part), the latest load time wins,
  so a batch that is replayed after a restart changes nothing.

The checkpoint records which files were read and which batches committed,
so a stop and restart neither loses nor repeats records. A record that arrives
late, after later files, still wins on its load time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from hypotheca.operators.relational import latest_per_key
from hypotheca.session import new_work_dir
from hypotheca.sources.files import file_book, file_cut_off, file_pool
from hypotheca.sources.sinks import materialize, replace_partitions
from hypotheca.sources.tables import ESMA_TIE_ORDER, up_to_last

ESMA_LOAN_SCHEMA = StructType(
    [StructField(c, StringType()) for c in ["loan_identifier", *ESMA_TIE_ORDER]]
    + [StructField("etl_updated", TimestampType())])

KEY = ["etl_source_file", "loan_identifier"]
OUTPUT_COLUMNS = ["etl_source_file", "loan_identifier", "book", "cut_off", "pool", "borrower_identifier",
                  "current_balance", "arrears_balance", "account_status", "etl_updated"]
TARGET_SCHEMA = ", ".join(f"{c} {'timestamp' if c == 'etl_updated' else 'date' if c == 'cut_off' else 'string'}"
                          for c in OUTPUT_COLUMNS)


def _fits(df: DataFrame):
    return (F.col("loan_identifier").isNotNull() & F.col("etl_updated").isNotNull()
            & F.col("etl_source_file").isNotNull() & file_cut_off("etl_source_file").isNotNull())


def _upsert_batch(target: str, quarantine: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        bad = batch.where(~F.coalesce(_fits(batch), F.lit(False)))
        (bad.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(quarantine))
        good = batch.where(F.coalesce(_fits(batch), F.lit(False)))
        book = F.when(file_book("etl_source_file") == "B", F.lit("B")).otherwise(F.lit("A"))
        # Columns after the last stored one can't change what is stored.
        read = good.select("loan_identifier", *up_to_last(ESMA_TIE_ORDER, OUTPUT_COLUMNS), "etl_updated")
        shaped = latest_per_key(read, KEY).select(
            "etl_source_file", "loan_identifier", book.alias("book"), file_cut_off("etl_source_file").alias("cut_off"),
            file_pool("etl_source_file").alias("pool"), "borrower_identifier", "current_balance", "arrears_balance",
            "account_status", "etl_updated")
        files = shaped.select("etl_source_file").distinct()
        held = ingested_records(batch.sparkSession, target).join(files, "etl_source_file", "left_semi")
        merged = latest_per_key(shaped.unionByName(held), KEY)
        # Stored apart first: the target can't be read and replaced in one step. Tasks sort their rows by file
        # to write them, so they get shares of a bounded size.
        replace_partitions(materialize(merged, "ingest_batch").hint("rebalance", "etl_source_file"), target, "etl_source_file")
    return run


def start_ingest(spark: SparkSession, landing: str, target: str, quarantine: str, checkpoint: str,
                 available_now: bool = True, max_files_per_trigger: int | None = None):
    """Start (or resume, from the checkpoint) the ingestion stream; the target exists from then on."""
    spark.createDataFrame([], TARGET_SCHEMA).write.mode("append").parquet(target)
    reader = spark.readStream.schema(ESMA_LOAN_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(landing)
    writer = stream.writeStream.foreachBatch(_upsert_batch(target, quarantine)).option(
        "checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingested_records(spark: SparkSession, target: str) -> DataFrame:
    """The ingested table: one row per (file, part)."""
    return spark.read.schema(TARGET_SCHEMA).parquet(target).select(*OUTPUT_COLUMNS)


def esma_file_stream_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the stored ESMA loan files as a stream into a fresh target, to
    completion, and return the resulting table."""
    work = new_work_dir(spark, "esma_ingest")
    target, quarantine, checkpoint = (f"{work}/{x}" for x in ("target", "quarantine", "checkpoint"))
    # The landing path is a pattern, so a single stored file streams like a folder of files.
    landing = f"{data_dir.rstrip('/')}/esma_loans_raw*.parquet"
    q = start_ingest(spark, landing, target, quarantine, checkpoint)
    q.awaitTermination()
    return ingested_records(spark, target)


def _reference_sql() -> str:
    from hypotheca.plans.sqltext import file_cut_off_sql, file_pool_sql, tiebreak
    return f"""
SELECT etl_source_file, loan_identifier,
       CASE WHEN starts_with(etl_source_file, 'ANNEX2_') THEN 'B' ELSE 'A' END AS book,
       {file_cut_off_sql()} AS cut_off, {file_pool_sql()} AS pool, borrower_identifier, current_balance,
       arrears_balance, account_status, etl_updated
FROM (SELECT *, row_number() OVER (PARTITION BY etl_source_file, loan_identifier
                                   ORDER BY etl_updated DESC, {tiebreak(ESMA_TIE_ORDER)}) AS rn
      FROM esma_loans_raw
      WHERE loan_identifier IS NOT NULL AND etl_updated IS NOT NULL AND ({file_cut_off_sql()}) IS NOT NULL)
WHERE rn = 1
"""


# The ingested table after the whole stream: latest record per (file, part).
ESMA_FILE_STREAM_INGEST_SQL = _reference_sql()
