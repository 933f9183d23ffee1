"""Hard negatives, text rules and conversation repair against plain Python versions.

All conversations, texts and vectors below are made up for the tests.
"""

import hashlib
import math
import random
import re
from functools import cache

import numpy as np
import pytest

from hypotheca.llm import conversations, hard_negatives, text_rules

WHITE = " \t\n\x0b\f\r"


# ---------------------------------------------------------------- hard negatives

def plain_negatives(rows):
    usable = {}
    for i, v, label in rows:
        if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v):
            found = (label, [math.floor(256 * x) for x in v])
            usable[i] = min(found, usable.get(i, found))
    out = []
    for a, (label, vector) in usable.items():
        if a % 50:
            continue
        scores = sorted((-sum(x * y for x, y in zip(vector, v)), i) for i, (_, v) in usable.items() if i != a)
        for s, p in [x for x in scores if usable[x[1]][0] == label][:5]:
            hard = [(n, i) for n, i in scores if usable[i][0] != label and 50 * -s <= 100 * -n <= 95 * -s][:3]
            out += [(a, p, rank, i, -s, -n) for rank, (n, i) in enumerate(hard, 1)]
    return sorted(out)


@pytest.mark.parametrize("blocks", [(2048, 8192), (3, 40)])
def test_hard_negatives_equal_a_comparison_of_all_rows(spark, blocks):
    rng = random.Random(1)
    rows = [(i * 10, [rng.gauss(0, 1) for _ in range(6)], rng.randrange(3)) for i in range(200)]
    rows += [(i * 10 + 1, rows[i % 4][1], rng.randrange(3)) for i in range(60)]  # ties
    rows += [rows[0], (50, rows[7][1], 0), (None, rows[0][1], 1), (2500, None, 1), (2550, [1.0, None], 1), (2600, [math.nan] * 6, 2),
             (2650, [math.inf] * 6, 2), (2700, rows[3][1], None), (2750, [1.0, 2.0], 1), (2800, [], 1), (2850, [0.0] * 6, 0)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id bigint, embedding array<double>, label int, rank string")
    got = hard_negatives.mine(table, anchors_per_block=blocks[0], rows_per_block=blocks[1]).collect()
    assert sorted(map(tuple, got)) == plain_negatives(rows)
    assert hard_negatives.mine(table.limit(0)).count() == 0


# ---------------------------------------------------------------- text rules

def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    inside = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if x.strip(WHITE)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))


def labelled_texts(count, rng):
    """Prose, and one poor text in twenty, full of digits and signs."""
    word = lambda letters: "".join(rng.choice(letters) for _ in range(rng.randint(2, 9)))
    prose = lambda: " ".join(word("abcdefghij") for _ in range(rng.randint(60, 200))) + "."
    junk = lambda: " ".join(word("#$%|0123456789") for _ in range(rng.randint(60, 200)))
    return [(i, junk() if i % 20 == 0 else prose(), int(i % 20 > 0)) for i in range(count)]


def test_text_counts_equal_the_plain_version_and_odd_texts_have_results(spark):
    rng = random.Random(5)
    texts = [None, "", " \n\t", "a", "a a a a", "a b c a b c", "x\nx\n\n\nx ", "é#  b c", "ab " * 100_000, "a\r\na\r\n" * 30]
    texts += ["".join(rng.choice("ab \n#") for _ in range(rng.randint(0, 200))) for _ in range(200)]
    docs = spark.createDataFrame([(2 ** 53 + 1 + i, t, True) for i, t in enumerate(texts)] + [(None, "a b", True)],
                                 "doc_id bigint, text string, kept boolean")
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    got = {r["doc_id"]: r for r in text_rules.judge(docs, labels).collect()}
    assert len(got) == len(texts) + 1
    for i, text in enumerate(texts):
        row = got[2 ** 53 + 1 + i]
        if len(text or "") < 1000:
            assert tuple(row[c] for c in text_rules.COUNTS) == plain_counts(text), text
        failed = row["n_words"] < 50 or 100 * row["n_repeat_words"] > 50 * row["n_words"]
        assert (row["base_failed"], row["kept"]) == (failed, not failed)
    assert text_rules.judge(docs.limit(0), labels).count() == 0


def test_forest_rejects_unusual_texts_that_it_has_not_seen_labelled(spark):
    rows = labelled_texts(1500, random.Random(6))
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows[:1000]] + [(0, None), (None, 1), (5, 1)], "doc_id bigint, quality int")
    kept = {r["doc_id"]: r["kept"] for r in text_rules.judge(docs, labels).collect()}
    new = [(kept[i], q) for i, _, q in rows[1000:]]
    assert sum(k for k, q in new if q) >= 0.97 * sum(q for _, q in new)
    assert sum(not k for k, q in new if not q) >= 0.9 * sum(not q for _, q in new)


def test_limit_counts_every_labelled_document():
    scores, good = np.array([0.9, 0.8, 0.7]), np.array([False, True, False])
    # The good documents at 0.8 are one in a hundred of all good ones, or more.
    steps, kinds = np.r_[scores, 0.1], np.r_[good, True]
    assert text_rules.calibrated_limit(steps, kinds, documents=np.array([10, 1, 50, 99])) == 0.7
    assert text_rules.calibrated_limit(steps, kinds, documents=np.array([10, 2, 50, 98])) == 0.9


# ---------------------------------------------------------------- conversations

def plain_repair(rows):
    """The cheapest repair, by trying every edit at every turn."""
    follows = {"": "u", "s": "u", "u": "a", "a": "u"}
    names = {"u": "user", "a": "assistant"}
    seen, faults = set(), []
    for _, role, text in rows:
        said = text.strip(WHITE)
        faults.append("blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else "")
        seen.add((role, text))

    @cache
    def best(i, state, inserted):
        then, options = follows[state], []
        if i == len(rows) and state in ("", "a"):
            options.append((0, "", ()))
        if inserted < 2:
            options.append((2, "I", (names[then] + ":",), best(i, then, inserted + 1)))
        if i < len(rows):
            options.append((3, "D", (), best(i + 1, state, 0)))
            _, role, text = rows[i]
            cut = faults[i] == "truncated"
            if faults[i] not in ("blank", "duplicate"):
                options.append((2 + cut, "R", (f"{names[then]}:{text}",), best(i + 1, then, 0)))
                if (role[:1], state) in {("s", ""), ("u", ""), ("u", "s"), ("u", "a"), ("a", "u")}:
                    options.append((cut, "K", (f"{role}:{text}",), best(i + 1, role[:1], 0)))
        whole = [o if len(o) == 3 else (o[0] + o[3][0], o[1] + o[3][1], o[2] + o[3][2]) for o in options]
        return min(whole, default=(math.inf, "", ()))

    turns = [t for t, _, _ in rows if t is not None]
    letters = [role[:1] for _, role, _ in rows]
    cost, audit, left = best(0, "", 0)
    return (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, *map(faults.count, ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(letters, letters[1:])), cost, audit,
            hashlib.sha256("\n".join(left).encode()).hexdigest())


@pytest.mark.parametrize("rows_per_chunk", [2, 4096])
def test_repairs_equal_trying_every_edit(spark, rows_per_chunk):
    rng = random.Random(7)
    roles, texts = ["user", "user", "assistant", "assistant", "system", "tool", None], ["x.", "y", "z!", " ", "", None, "w?", "q.", "r. \n", "s."]
    rows = [(c, rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(texts), 1) for c in range(80) for _ in range(rng.randint(1, 12))]
    rows += [(90, t, "user", "same.", 1) for t in (3, 3, 3, 5)] + [(91, 1, "user", "a" * 100_000, 1), (None, 1, "user", "lost.", 1)]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, place int")
    asked = spark.createDataFrame([(c,) for c in [*range(80), 90, 91, 99]], "conv_id bigint")
    got = {r["conv_id"]: tuple(r)[1:] for r in conversations.repair_report(turns, asked, rows_per_chunk).collect()}
    by_conversation = {c: [] for c in [*range(80), 90, 91, 99]}
    for c, turn, role, text, _ in rows:
        if c is not None:
            by_conversation[c].append((turn, role or "", text or ""))
    order = lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.sha256(r[2].encode()).digest())
    assert got == {c: plain_repair(tuple(sorted(r, key=order))) for c, r in by_conversation.items()}


def test_one_long_conversation_spreads_over_chunks_and_empty_tables_pass(spark):
    turns = spark.range(3000).selectExpr("1L AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role",
                                         "concat('turn ', id, '.') AS text")
    plan = conversations.plan_repairs(conversations.distinct_turns(turns), 100)
    assert plan.count() >= 30 and plan.where("audit RLIKE '[^K]'").count() == 0
    report = conversations.repair_report(turns.limit(0), turns.select("conv_id").distinct())
    assert tuple(report.first()) == (1, 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
