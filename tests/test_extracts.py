"""The extract catalogue on files written here (contents made up for the test),
including a Latin-1 file, an unmapped name and rows wider than the header."""

import os
import tempfile

from hypotheca.sources.extracts import UNMAPPED, extract_catalog


def test_catalogue(spark):
    folder = tempfile.mkdtemp(prefix="extracts-test-")
    with open(os.path.join(folder, "loans_20261001.csv"), "w", encoding="utf-8") as f:
        f.write("loan;amount;start\n1;10.5;2026-01-31\n2;11;2026-02-28\n")
    with open(os.path.join(folder, "persons_20261001.csv"), "w", encoding="latin-1") as f:
        f.write("person;city\n7;Müller-Straße\n")
    with open(os.path.join(folder, "odd_20261001.csv"), "w", encoding="utf-8") as f:
        f.write("a;b\n1;2;3\n")
    mapping = spark.createDataFrame([("loans", "dwh_loans", "loans"), ("persons", "dwh_persons", "persons")],
                                    "filename string, dwh_table_name string, eng_name string")
    got = {r.file_name: r for r in extract_catalog(spark, folder + "/*.csv", mapping).collect()}
    assert got["loans_20261001.csv"].table_name == "dwh_loans"
    assert got["loans_20261001.csv"].columns == ["loan", "amount", "start"]
    assert got["loans_20261001.csv"].types == ["integer", "double", "date"]
    assert got["loans_20261001.csv"].data_rows == 2
    assert got["loans_20261001.csv"].error is None
    assert got["persons_20261001.csv"].sample_rows == ["7;Müller-Straße"]
    assert got["odd_20261001.csv"].table_name == UNMAPPED
    assert got["odd_20261001.csv"].error == "rows wider than the header"


def test_a_folder_of_part_files_is_one_extract(spark):
    folder = tempfile.mkdtemp(prefix="extracts-test-")
    rows = spark.range(0, 40, 1, 4).selectExpr("id AS loan", "'x' AS city")
    rows.write.option("sep", ";").option("header", True).csv(f"{folder}/loans_20261001.csv")
    mapping = spark.createDataFrame([("loans", "dwh_loans", "loans")], "filename string, dwh_table_name string, eng_name string")
    [got] = extract_catalog(spark, folder + "/*.csv", mapping).collect()
    assert (got.file_name, got.table_name, got.data_rows) == ("loans_20261001.csv", "dwh_loans", 40)
    assert (got.columns, got.types, len(got.sample_rows)) == (["loan", "city"], ["integer", "text"], 10)
