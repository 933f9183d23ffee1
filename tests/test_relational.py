"""Row picking and group totals on rows built here, with one key holding a
third of all rows (values made up for the test)."""

from pyspark.sql import functions as F

from hypotheca.operators.relational import first_per_key, greatest_per_key, table_latest, with_group_totals


def _rows():
    rows = [("hot", i, float(i % 7), None if i % 11 == 0 else f"v{i % 5}") for i in range(3000)]
    rows += [(f"k{i % 600}", 3000 + i, float(i % 13), f"w{i % 3}") for i in range(6000)]
    return rows


def test_group_totals_with_a_hot_key(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "key string, n int, x double, tag string")
    got = {r.n: (r.total, r.cnt) for r in with_group_totals(df, ["key"], [F.sum("x").alias("total"),
                                                                          F.count(F.lit(1)).alias("cnt")]).collect()}
    sums, counts = {}, {}
    for k, _, x, _ in rows:
        sums[k] = sums.get(k, 0.0) + x
        counts[k] = counts.get(k, 0) + 1
    assert len(got) == len(rows)
    assert all(got[n] == (sums[k], counts[k]) for k, n, _, _ in rows)


def test_group_totals_of_wanted_rows_span_the_group(spark):
    df = spark.createDataFrame([("a", 1, 5.0), ("a", 2, 7.0), ("b", 3, 1.0), (None, 4, 2.0)], "key string, n int, x double")
    got = with_group_totals(df, ["key"], [F.sum("x").alias("total")], F.col("n").isin(1, 4)).select("key", "n", "total").collect()
    assert sorted(map(tuple, got), key=str) == [("a", 1, 12.0), (None, 4, None)]


def test_group_totals_spread_a_hot_key(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        df = spark.createDataFrame(_rows(), "key string, n int, x double, tag string").repartition(8)
        joined = with_group_totals(df, ["key"], [F.sum("x").alias("total")])
        rows = joined.select("key", "n", "total", F.spark_partition_id().alias("task")).collect()
        assert len({r.task for r in rows if r.key == "hot"}) > 1
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_greatest_and_first_per_key(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "key string, n int, x double, tag string")
    greatest = {r.key: r.n for r in greatest_per_key(df, ["key"], [F.col("x"), F.col("tag")]).collect()}
    first = {r.key: r.n for r in first_per_key(df, ["key"], [F.col("x"), F.col("n")]).collect()}
    by_key = {}
    for k, n, x, tag in rows:
        by_key.setdefault(k, []).append((n, x, tag))
    for k, items in by_key.items():
        best = max(items, key=lambda t: (t[1], t[2] is not None, t[2] or "", t[0]))
        assert greatest[k] == best[0]
        assert first[k] == min(items, key=lambda t: (t[1], t[0]))[0]


def test_table_latest_keeps_the_whole_latest_load(spark):
    df = spark.createDataFrame([(1, 10), (2, 10), (3, 9), (4, 10)], "id int, load int")
    assert sorted(r.id for r in table_latest(df, "load").collect()) == [1, 2, 4]
