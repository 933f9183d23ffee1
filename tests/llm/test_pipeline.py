"""The whole way from documents to sequences, on made-up texts."""

import random

import corpus_pipeline
from hypotheca.llm import corpus_statistics


def stored_tables(spark, folder):
    """Good texts, one of them twice, one with a small change, one with a test item; poor texts; odd rows."""
    rng = random.Random(8)
    words = "the thing was on and in there over land by which other people often went along their own way".split()
    good = lambda n: " ".join(rng.choice(words) + rng.choice(["", "s", "ed"]) for _ in range(n))
    poor = lambda: " | ".join(rng.choices("xqz vvk ZZT ### &&& kkp".split(), k=60))
    item = good(30)
    texts = [good(3000 if i == 1 else 300) for i in range(150)]
    texts += [texts[0], texts[1] + " end", good(100) + " " + item + " " + good(100)]
    rows = [(i, t, f"s{i % 2}", "en") for i, t in enumerate(texts)] + [(1000 + i, poor(), "poor", None) for i in range(100)]
    spark.createDataFrame(rows + [(2000, None, None, None)], "doc_id bigint, text string, source string, lang string").write.parquet(
        f"{folder}/documents.parquet")
    spark.createDataFrame([(r[0], int(r[0] < 1000)) for r in rows], "doc_id bigint, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_clean_documents_reach_the_sequences_once(spark, tmp_path):
    folder = str(tmp_path)
    stored_tables(spark, folder)
    packed = corpus_pipeline.run(spark, folder).toPandas()
    assert set(packed["doc_id"]) - {2000} == set(range(150))
    got = {(r["stage"], r["source"]): r for r in corpus_pipeline.statistics(spark, folder).collect()}
    good = {stage: got[stage, "s0"]["documents"] + got[stage, "s1"]["documents"] for stage, _ in got}
    assert good == {"input": 153, "quality": 153, "deduplicated": 151, "decontaminated": 150, "packed": 150}
    assert [got[stage, "poor"]["documents"] for stage in good] == [100 * (stage == "input") for stage in good]
    assert sum(r["tokens"] for (stage, _), r in got.items() if stage == "packed") == packed["length"].sum() - packed["doc_id"].nunique()
    assert got["packed", "poor"]["kept_tokens"] == 0 and got["input", None]["kept_tokens"] is None


def test_shares_of_null_sources_and_emptied_pairs(spark):
    schema = "source string, lang string, tokens bigint"
    begun = spark.createDataFrame([("a", None, 3), ("a", None, 1), (None, None, 0), ("a", "en", 5)], schema)
    left = spark.createDataFrame([("a", None, 1)], schema)
    got = {tuple(r) for r in corpus_statistics.kept_shares({"input": begun, "end": left}).collect()}
    assert got == {("input", "a", None, 2, 4, 1.0, 1.0), ("input", None, None, 1, 0, 1.0, None), ("input", "a", "en", 1, 5, 1.0, 1.0),
                   ("end", "a", None, 1, 1, 0.5, 0.25), ("end", None, None, 0, 0, 0.0, None), ("end", "a", "en", 0, 0, 0.0, 0.0)}
    assert corpus_statistics.kept_shares({"input": begun.limit(0), "end": left.limit(0)}).count() == 0
