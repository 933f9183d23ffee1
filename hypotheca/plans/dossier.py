"""Audit dossiers: every stored row about chosen book B loans, as JSON text.

Each source table is filtered with a semi join on the chosen loans (a
DataFrame, not a list on the driver), every row becomes one JSON object with
all its columns (ISO dates, decimals as numbers, NULL kept), and the tables
are stacked. Rows stay on the executors and are written as JSON text files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hypotheca.plans import source
from hypotheca.plans.params import latest_value
from hypotheca.session import new_work_dir
from hypotheca.sources.tables import Tables


def _as_json(df: DataFrame) -> F.Column:
    return F.to_json(F.struct(*[F.col(c) for c in df.columns]),
                     {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
                      "dateFormat": "yyyy-MM-dd"})


def _rows(df: DataFrame, name: str, loan_col) -> DataFrame:
    return df.select(loan_col.alias("loan_number"), F.lit(name).alias("table_name"), _as_json(df).alias("row_json"))


def loan_dossier(t: Tables, loans: DataFrame, load_time) -> DataFrame:
    """Rows about the chosen loans: source parts and collateral of load
    ``load_time``, all application statuses, the borrowers' person rows, and
    the ESMA loan, ESMA collateral and forbearance rows of the loans' parts."""
    chosen = loans.select(F.col("loan_number").cast("bigint").alias("loan_number")).distinct()
    ts = F.lit(load_time).cast("timestamp")
    parts = t.source_loan_parts.where(F.col("etl_updated") == ts).join(chosen, "loan_number", "left_semi")
    coll = t.source_collateral.where(F.col("etl_updated") == ts).join(chosen, "loan_number", "left_semi")
    apps = t.application_status.join(chosen, "loan_number", "left_semi")
    owners = parts.select("loan_number", F.col("customer_number").alias("person_number")).distinct()
    persons = t.persons.join(owners, "person_number", "inner")
    out = (_rows(parts, "source_loan_parts", F.col("loan_number"))
           .unionByName(_rows(coll, "source_collateral", F.col("loan_number")))
           .unionByName(_rows(apps, "application_status", F.col("loan_number")))
           .unionByName(persons.select("loan_number", F.lit("persons").alias("table_name"),
                                       _as_json(persons.drop("loan_number")).alias("row_json"))))
    for name in ("esma_loans_raw", "esma_collateral_raw", "forbearance_register"):
        df = getattr(t, name)
        keyed = df.where(F.length("loan_identifier") == 9).withColumn(
            "_loan", source.loan_of_part(F.col("loan_identifier")))
        hit = keyed.join(chosen.withColumnRenamed("loan_number", "_loan"), "_loan", "left_semi")
        out = out.unionByName(hit.select(F.col("_loan").alias("loan_number"), F.lit(name).alias("table_name"),
                                         _as_json(hit.drop("_loan")).alias("row_json")))
    return out


def write_dossier(dossier: DataFrame, folder: str) -> DataFrame:
    """Write one request's dossier as JSON text files in its own folder; returns it as written."""
    dossier.write.mode("overwrite").json(folder)
    return dossier.sparkSession.read.schema(dossier.schema).json(folder)


def loan_dossier_export_job(spark: SparkSession, data_dir: str, loans=None, load_time=None,
                            folder: str | None = None) -> DataFrame:
    """Dossier of the loans named in the forbearance register (or given loans)
    at the latest source load (or a given load time), written to ``folder``
    (default: a new one)."""
    t = Tables(spark, data_dir)
    if loans is None:
        loans = (t.forbearance_register.where(F.length("loan_identifier") == 9)
                 .select(source.loan_of_part(F.col("loan_identifier")).alias("loan_number")))
    elif isinstance(loans, (list, tuple, set)):
        loans = spark.createDataFrame([(int(x),) for x in loans], "loan_number bigint")
    ts = load_time or latest_value(t.source_loan_parts, "etl_updated")
    return write_dossier(loan_dossier(t, loans, ts), folder or new_work_dir(spark, "loan_dossier"))
