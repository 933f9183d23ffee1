"""Streaming ingest of ESMA loan files: exactly once across a restart, late
records, and quarantine. The records below are made up for the test."""

import datetime as dt
import os
import tempfile

from hypotheca.streaming import esma_ingest

COLS = [f.name for f in esma_ingest.ESMA_LOAN_SCHEMA.fields]


def _record(file, loan, balance, ts):
    row = {c: None for c in COLS}
    row.update({"etl_source_file": file, "loan_identifier": loan, "borrower_identifier": "B" + (loan or "x"),
                "current_balance": balance, "arrears_balance": "0", "account_status": "PERF", "etl_updated": ts})
    return tuple(row[c] for c in COLS)


def test_ingest_once_across_restart(spark):
    work = tempfile.mkdtemp(prefix="ingest-test-")
    landing, target, quarantine, checkpoint = (os.path.join(work, x) for x in
                                               ("landing", "target", "quarantine", "checkpoint"))
    b_file = "ANNEX2_RREL_LOANLEVEL_EXPORT_NL_DNLMAM05_2026_08_01.csv"
    a_file = "202609_ESMA_RREL_P01_v1.csv"
    t0 = dt.datetime(2026, 9, 1, 8, 0)
    first = [_record(b_file, "100000101", "10.00", t0), _record(b_file, "100000101", "10.00", t0),
             _record(a_file, "300000001-1", "5.00", t0), _record("unknown_name.csv", "1", "1", t0),
             _record(b_file, None, "3", t0)]
    spark.createDataFrame(first, esma_ingest.ESMA_LOAN_SCHEMA).coalesce(1).write.parquet(
        os.path.join(landing, "batch1"))
    esma_ingest.start_ingest(spark, landing + "/*", target, quarantine, checkpoint).awaitTermination()
    # A correction of the August file arrives after the September file.
    late = [_record(b_file, "100000101", "12.50", t0 + dt.timedelta(days=30))]
    spark.createDataFrame(late, esma_ingest.ESMA_LOAN_SCHEMA).coalesce(1).write.parquet(
        os.path.join(landing, "batch2"))
    esma_ingest.start_ingest(spark, landing + "/*", target, quarantine, checkpoint).awaitTermination()
    # A restart with nothing new changes nothing.
    esma_ingest.start_ingest(spark, landing + "/*", target, quarantine, checkpoint).awaitTermination()
    got = {(r.etl_source_file, r.loan_identifier): r for r in esma_ingest.ingested_records(spark, target).collect()}
    assert set(got) == {(b_file, "100000101"), (a_file, "300000001-1")}
    assert got[(b_file, "100000101")].current_balance == "12.50"
    assert got[(b_file, "100000101")].book == "B"
    assert got[(b_file, "100000101")].cut_off == dt.date(2026, 8, 31)
    assert got[(a_file, "300000001-1")].pool == "P01"
    assert spark.read.parquet(quarantine).count() == 2
