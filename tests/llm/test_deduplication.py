"""Line, exact and near deduplication against brute force, with odd rows."""

import hashlib
import random
import re

import numpy as np
import pytest

from hypotheca.llm import exact_dedup, line_dedup, simhash_dedup
from hypotheca.llm.graph import connected_components

SCHEMA = "doc_id bigint, text string, lang string, _row int, count int"  # extra columns with names used inside


def documents(spark, texts):
    return spark.createDataFrame([(i, t, None, i, i) for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies with other white space, near copies, shared lines, null, empty, long ones."""
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(400)]
    plain = [" ".join(rng.choices(words, k=60)) for _ in range(40)]
    out = [*plain, *(t.replace(" ", "\n", 3) for t in plain[:10]), *[plain[0]] * 300, plain[1] + " more", None, "", " \n\t",
           "Shared Line Of Text\nown line one\n  shared line of text ", "shared line of text\nÉclair line of text",
           "éclair line of text\nshort\nshort", "short", "x " * 50_000, "\n".join(["Same long line"] * 2000)]
    return list(enumerate(out))


def test_exact_groups(spark, texts):
    got = {r["doc_id"]: r for r in exact_dedup.duplicate_report(documents(spark, texts)).collect()}
    groups = {}
    for i, t in texts:
        groups.setdefault(re.sub("[\x20\x09-\x0D]", "", t or ""), []).append((-len(t or ""), i))
    assert len(got) == len(texts)
    for content, members in groups.items():
        keep = min(members)[1]
        for _, i in members:
            want = (keep, len(members), i == keep, hashlib.sha256(content.encode()).hexdigest())
            assert (got[i]["keep_id"], got[i]["group_size"], got[i]["kept"], got[i]["text_sha256"]) == want


def test_exact_groups_with_a_split_content(spark, texts, monkeypatch):
    monkeypatch.setattr(exact_dedup, "SAMPLE_SHARE", 1.0)
    docs = documents(spark, texts)
    assert exact_dedup._frequent(docs.select(docs.text.alias("_text")))
    test_exact_groups(spark, texts)
    kept = exact_dedup.deduplicate(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len({re.sub("[\x20\x09-\x0D]", "", t or "") for _, t in texts})


@pytest.mark.parametrize("share", [exact_dedup.SAMPLE_SHARE, 1.0])
def test_null_and_empty_texts_tie(spark, monkeypatch, share):
    monkeypatch.setattr(exact_dedup, "SAMPLE_SHARE", share)
    docs = documents(spark, [(i, None if i % 2 else "") for i in range(1, 11)])
    assert {(r["keep_id"], r["group_size"]) for r in exact_dedup.duplicate_report(docs).collect()} == {(1, 10)}


def test_repeated_and_null_identifiers_keep_one_row(spark):
    docs = documents(spark, [(1, "a b"), (1, "a b"), (None, "ab"), (None, "only here")])
    assert sorted(r["text"] for r in exact_dedup.deduplicate(docs).collect()) == ["a b", "only here"]


def test_line_deduplication(spark, texts):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\f\r"))
    got = {r["doc_id"]: r for r in line_dedup.deduplicate_lines(documents(spark, texts)).collect()}
    owner = {}
    for i, t in texts:
        for line in (t or "").split("\n"):
            if len(key(line)) >= 10:
                owner.setdefault(key(line), i)
    for i, t in texts:
        lines = (t or "").split("\n")
        kept = [x for x in lines if owner.get(key(x), i) == i]
        assert (got[i]["n_lines"], got[i]["n_dropped"], got[i]["kept_text"]) == (
            len(lines), len(lines) - len(kept), "\n".join(kept))


def test_fingerprint_is_the_majority_of_the_hashes(spark):
    text = "One two  three\tFOUR é"
    words = ["one", "two", "three", "four", "é"]
    shingles = spark.createDataFrame([(" ".join(words[i:i + 3]),) for i in range(3)], "s string")
    hashes = [r[0] & (2 ** 64 - 1) for r in shingles.selectExpr("xxhash64(s)").collect()]
    want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > 3)
    assert simhash_dedup.fingerprint(text, 3) & (2 ** 64 - 1) == want
    assert simhash_dedup.fingerprint(None, 3) == simhash_dedup.fingerprint(" \n", 3) == 0


def brute_components(fps, max_bits):
    root = list(range(len(fps)))
    for i in range(len(fps)):
        for j in np.flatnonzero(np.bitwise_count(fps[:i] ^ fps[i]) <= max_bits):
            a, b = root[i], root[j]
            root = [min(a, b) if r in (a, b) else r for r in root]
    return root


def test_anchors_find_every_link(spark):
    """Random fingerprints with neighbours at up to two bits, and one dense cluster."""
    rng = np.random.default_rng(3)
    fps = list(rng.integers(0, 2 ** 63, 150).astype(np.uint64))
    for base in fps[:60]:
        fps.append(base ^ np.uint64(1 << int(rng.integers(64))) ^ np.uint64(1 << int(rng.integers(64))))
    for _ in range(250):  # more than are compared pair by pair
        bits = rng.choice(18, 4, replace=False) + 46
        fps.append(fps[0] ^ np.uint64(sum(1 << int(b) for b in bits[:int(rng.integers(1, 5))])))
    fps = np.unique(np.array(fps, np.uint64))
    rows = [(int(f), i) for i, f in enumerate(fps.view(np.int64))]
    links = simhash_dedup.links(spark.createDataFrame(rows, "fp bigint, node bigint"))
    roots = {r["node"]: r["root"] for r in connected_components(links).collect()}
    assert [roots.get(i, i) for i in range(len(fps))] == brute_components(fps, 2)


def test_near_duplicates_keep_one_of_each_group(spark, texts):
    docs = documents(spark, texts)
    groups = {r["doc_id"]: r for r in simhash_dedup.near_duplicate_groups(docs).collect()}
    ids = sorted(groups)
    fps = np.array([groups[i]["fp"] for i in ids], np.int64).view(np.uint64)
    assert [groups[i]["component_id"] for i in ids] == brute_components(fps, 2)
    kept = simhash_dedup.deduplicate(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({g["component_id"] for g in groups.values()})


def test_long_chains_become_one_component(spark):
    chain = spark.range(1, 60).selectExpr("id AS a", "id - 1 AS b")
    assert {r["root"] for r in connected_components(chain).collect()} == {0}


@pytest.mark.parametrize("operator", [exact_dedup.duplicate_report, exact_dedup.deduplicate, line_dedup.deduplicate_lines,
                                      simhash_dedup.near_duplicate_groups, simhash_dedup.deduplicate])
def test_empty_table(spark, operator):
    assert operator(documents(spark, [])).count() == 0
