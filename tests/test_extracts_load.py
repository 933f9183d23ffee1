"""Loading delivered extracts and storing tables in versions. All records are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from hypotheca.sources.extracts import load_extracts
from hypotheca.sources.sinks import latest_version, store_version

SCHEMA = "id bigint, name string, amount decimal(18,2), loaded timestamp"


def test_readable_records_are_typed_and_others_kept_apart(spark, tmp_path):
    good = ('id;name;amount;loaded\n1;" a;""b""\nc ";12.50;2026-08-31T22:30:00.123456\n2;;;\n3;"";-1.00;\n4;  x ;0.10;\n')
    bad = "id;name;amount;loaded\n5;too;many;fields;here\n6;few\nseven;text;1.00;\n8;née €;2.00;\n"
    (tmp_path / "good.csv").write_text(good, encoding="utf-8")
    (tmp_path / "bad+1.csv").write_text(bad, encoding="utf-8")
    (tmp_path / "old.csv").write_bytes("id;name;amount;loaded\n9;née;3.00;\n".encode("latin-1"))
    rows, unreadable = load_extracts(spark, f"{tmp_path}/*.csv", SCHEMA, str(tmp_path / "stored"))
    got = {r.id: (r.name, r.amount and str(r.amount), r.loaded and r.loaded.microsecond) for r in rows.collect()}
    assert got == {1: (' a;"b"\nc ', "12.50", 123456), 2: (None, None, None), 3: (None, "-1.00", None), 4: ("  x ", "0.10", None),
                   8: ("née €", "2.00", None), 9: ("née", "3.00", None)}
    assert {(r.file_name.rsplit("/", 1)[1], r.raw_record.strip()) for r in unreadable.collect()} == {
        ("bad+1.csv", "5;too;many;fields;here"), ("bad+1.csv", "6;few"), ("bad+1.csv", "seven;text;1.00;")}


def test_a_write_that_fails_halfway_leaves_the_old_version(spark, tmp_path):
    path = str(tmp_path / "register")
    assert store_version(spark.range(5), path).count() == 5
    broken = spark.range(0, 1000, 1, 8).select(F.when(F.col("id") < 900, F.col("id")).otherwise(F.raise_error(F.lit("stop"))).cast("bigint").alias("id"))
    with pytest.raises(Exception, match="stop"):
        store_version(broken, path)
    assert latest_version(spark, path).count() == 5
    assert store_version(spark.range(7), path).count() == 7
    assert latest_version(spark, path, 1).count() == 5
