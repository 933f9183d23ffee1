"""The arrears state machine against its rules, on rows built here.

The balances, statuses and arrears below are made up for the test.
"""

import datetime as dt
import random

from hypotheca.plans import arrears, ifrs9, monthly_state
from hypotheca.plans.params import month_end
from hypotheca.sources.sinks import read_months, replace_months, stored_months
from hypotheca.sources.tables import Tables

SCHEMA = ("pool_cut_off_date date, loan_identifier string, borrower_identifier string, account_status int, "
          "current_balance double, arrears_balance double")


def _months(n, start=dt.date(2025, 10, 31)):
    return [month_end(start, i) for i in range(n)]


def test_worked_example(spark):
    statuses = [2, 2, 2, 2, 3, 1, 1, 2]
    amounts = [200, 400, 600, 800, 1200, 300, 0, 200]
    rows = [(d, "L1-1", "B1", s, 100000.0, float(a)) for d, s, a in zip(_months(8), statuses, amounts)]
    got = arrears.arrears_history(spark.createDataFrame(rows, SCHEMA)).orderBy("pool_cut_off_date").collect()
    assert [r.consecutive_months_in_arrears for r in got] == [1, 2, 3, 4, 5, 6, 1]
    assert [r.months_in_arrears for r in got] == ["1", "2", "3", ">3", "default", "default", "1"]
    assert got[-1].first_date_in_arrears == _months(8)[7]
    assert got[5].first_date_in_arrears == _months(8)[0]


def brute_force(rows):
    """The rules applied month by month, reading the previous month's output."""
    by_cut = {}
    for r in rows:
        by_cut.setdefault(r[0], []).append(r)
    state, out = {}, []
    for cut in sorted(by_cut):
        parts = [r for r in by_cut[cut] if r[3] is not None and r[3] != 4 and r[4] > 0]
        per_b = {}
        for r in parts:
            per_b.setdefault(r[2], []).append(r)
        new_state = {}
        for r in parts:
            sibs = per_b[r[2]]
            total = r[5]
            a = None if total is None else total / len(sibs)
            gross = sum(x[4] for x in sibs)
            ratio = None if total is None else round(100 * total / gross + 1e-12, 1)
            prev = state.get(r[1])
            cont = prev is not None and prev["cut"] == month_end(cut, -1)
            n = prev["n"] + 1 if cont else (1 if total is not None and total > 5 else None)
            if r[3] is None or n is None or a is None or a < 5:
                continue
            s23 = r[3] in (2, 3)
            if s23 and n == 3 and ratio is not None and ratio < 1:
                label = "3"
            elif s23 and n >= 3 and ratio is not None and ratio >= 1:
                label = "default"
            elif s23 and n >= 3:
                label = ">3"
            elif cont and prev["label"] == "default" and total > 5:
                label = "default"
            else:
                label = str(n)
            first = prev["first"] if cont else cut
            new_state[r[1]] = {"cut": cut, "n": n, "label": label, "first": first}
            out.append((cut, r[1], n, label, first))
        state = new_state
    return sorted(out)


def test_history_matches_month_by_month_rules(spark):
    rng = random.Random(7)
    months = _months(12)
    rows = []
    for b in range(25):
        n_parts = rng.choice([1, 1, 2, 3])
        for p in range(n_parts):
            for i, d in enumerate(months):
                if rng.random() < 0.08:
                    continue  # a month not delivered: the state resets
                status = rng.choice([1, 1, 2, 2, 3, None, 4])
                total = rng.choice([0.0, 4.99, 5.0, 5.01, 10.0, 300.0, 900.0, 2500.0, None])
                rows.append((d, f"L{b}-{p}", f"B{b}", status, rng.choice([50000.0, 120000.0]), total))
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted((r.pool_cut_off_date, r.loan_identifier, r.consecutive_months_in_arrears, r.months_in_arrears,
                  r.first_date_in_arrears) for r in arrears.arrears_history(df).collect())
    assert got == brute_force(rows)


def test_single_months_add_up_to_the_whole_history(spark, odd_dir, tmp_path):
    """Each month from the stored month before, on tables with nulls, repeated rows and repeated keys."""
    path, t = str(tmp_path / "state"), Tables(spark, odd_dir)
    register = arrears.arrears_register_build_job(spark, odd_dir).cache()
    first = {r.loan_identifier: (r.first_cut_off, r.initial_pd) for r in ifrs9.initial_recognition_job(spark, odd_dir).collect()}
    states, months = {}, _months(12)
    for r in register.collect():
        states[r.book, r.pool_cut_off_date, r.loan_identifier] = (
            r.consecutive_months_in_arrears, r.months_in_arrears, r.first_date_in_arrears)
    defaults = {r.borrower_identifier: r.first_default_date for r in register.where("months_in_arrears = 'default'").collect()}
    records = monthly_state.month_records(t.ecb_tape_raw, t.esma_loans_raw, months[0], months[-1])
    records = replace_months(records, str(tmp_path / "records"), "pool_cut_off_date")
    seen = {}
    for d in months:
        rows = monthly_state.add_month(records, path, d).collect()
        assert len(rows) == records.where(f"pool_cut_off_date = '{d}'").count() > 0
        for r in rows:
            seen.setdefault((r.book, r.loan_identifier), d)
            assert (r.consecutive_months_in_arrears, r.months_in_arrears, r.first_date_in_arrears) == states.get(
                (r.book, d, r.loan_identifier), (None, None, None))
            default = defaults.get(r.borrower_identifier)
            assert r.first_default_date == (default if default and default <= d else None)
            assert (r.first_cut_off, r.initial_pd) == (first[r.loan_identifier] if r.book == "B" else (seen[r.book, r.loan_identifier], None))
    again = monthly_state.monthly_state_run_job(spark, odd_dir, months[-1], path)
    assert sorted(map(str, again.collect())) == sorted(map(str, rows))


def test_a_month_reads_its_own_records_and_the_month_before(spark, odd_dir, tmp_path):
    monthly_state.monthly_state_run_job(spark, odd_dir, _months(3)[-1], str(tmp_path))
    parts = read_months(spark, f"{tmp_path}/parts", monthly_state.PARTS)
    plan = parts.where(f"pool_cut_off_date = '{_months(2)[-1]}'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(pool_cut_off_date" in plan


def test_a_rerun_without_rows_leaves_none_behind(spark, tmp_path):
    schema, months = "pool_cut_off_date date, loan_identifier string", _months(4)
    all_months = spark.createDataFrame([(d, "1-1") for d in months], schema)
    assert replace_months(all_months, str(tmp_path / "t"), "pool_cut_off_date").count() == 4
    left = arrears.store_arrears_history(all_months.where(f"pool_cut_off_date < '{months[2]}'"), str(tmp_path / "t"), months[1])
    assert [r[0] for r in left.select("pool_cut_off_date").orderBy("pool_cut_off_date").collect()] == months[:2]
    left = arrears.store_forbearance_candidates(all_months.limit(0), str(tmp_path / "t"), months[0])
    assert [r[0] for r in left.select("pool_cut_off_date").collect()] == [months[1]]
    assert stored_months(spark, str(tmp_path / "t"), "pool_cut_off_date") == months


def probation_rules(rows, book):
    """Arrears states with probation, month by month. ``rows``: cut-off, part, status, total, part arrears, ratio."""
    state, out = {}, []
    for cut in sorted({r[0] for r in rows}):
        new = {}
        for _, part, status, total, a, ratio in [r for r in rows if r[0] == cut]:
            last = state.get(part)
            last = last if last and last["cut"] == month_end(cut, -1) else None
            label = last and last["label"]
            if total == 0 and label == "default":
                new[part] = dict(cut=cut, n=last["n"] + 1, label="probation", first=last["first"], info=cut)
            elif total == 0 and label == "probation" and cut <= month_end(last["info"], 12):
                new[part] = dict(last, cut=cut, n=0)
            else:
                n = last["n"] + 1 if last else 1 if book == "B" or (total or 0) > 5 else None
                if None in (status, n, a) or a < 5:
                    continue
                if status in (2, 3) and n >= 3:
                    name = "default" if ratio >= 1 else "3" if n == 3 else ">3"
                else:
                    name = "default" if label == "default" and total > 5 else str(n)
                first = last and last["first"] or (cut if (total or 0) > 5 else None)
                new[part] = dict(cut=cut, n=n, label=name, first=first, info=cut)
        state = new
        out += [(part, cut, s["n"], s["label"], s["first"], s["info"]) for part, s in new.items()]
    return sorted(out, key=str)


def test_probation_matches_month_by_month_rules(spark):
    rng, rows = random.Random(9), {"A": [], "B": []}
    for book in rows:
        for p in range(40):
            for i, d in enumerate(_months(36)):
                late = i % 20 < rng.choice([4, 5, 6]) if p % 2 else rng.random() < 0.6
                total = rng.choice([5.0, 900.0, 900.0, 900.0]) if late else rng.choice([0.0] * 40 + [None, 3.0])
                if rng.random() > 0.01:
                    rows[book].append((d, f"{book}{p}", rng.choice([2, 3, 3, 3, 1, None]) if late else 1, total, total, 2.0))
    inputs = spark.createDataFrame(
        [(book, r[0], r[1], "b", *r[2:]) for book, some in rows.items() for r in some],
        "book string, pool_cut_off_date date, loan_identifier string, borrower_identifier string, account_status int, "
        "total_arrears double, part_arrears double, ratio double")
    got = [(r.loan_identifier, r.pool_cut_off_date, r.consecutive_months_in_arrears, r.months_in_arrears, r.first_date_in_arrears,
            r.last_arrears_info_date) for r in arrears.probation_states(inputs).collect()]
    assert sorted(got, key=str) == sorted(probation_rules(rows["A"], "A") + probation_rules(rows["B"], "B"), key=str)
    assert sum(g[3] == "probation" for g in got) > 200


def book_b_rules(rows):
    """Book B's rules month by month. ``rows``: cut-off, part, borrower, ECB status, net balance, arrears."""
    state, out = {}, []
    for cut in sorted({r[0] for r in rows}):
        parts, new = [r for r in rows if r[0] == cut and r[4] > 0], {}
        for _, part, borrower, status, _, a in parts:
            siblings = [r for r in parts if r[2] == borrower]
            total, net = sum(r[5] or 0 for r in siblings), sum(r[4] for r in siblings)
            prev = state.get(part)
            prev = prev if prev and prev[0] == month_end(cut, -1) else None
            if status is None or a is None or a < 5:
                continue
            n, ratio = (prev[1] + 1 if prev else 1), round(100 * a / net + 1e-12, 1)
            if status in (2, 3) and n >= 3:
                label = "default" if ratio >= 1 else "3" if n == 3 else ">3"
            else:
                label = "default" if prev and prev[2] == "default" and total > 5 else str(n)
            first = prev and prev[3] or (cut if total > 5 else None)
            new[part] = (cut, n, label, first)
            out.append((part, *new[part]))
        state = new
    return sorted(out, key=str)


def test_book_b_history_and_register_match_month_by_month_rules(spark):
    rng, codes = random.Random(5), {1: "PERF", 2: "ARRE", 3: "DFLT", 4: "RDMD", None: "ND5"}
    rows = [(d, f"1000{b}-{p}", f"B{b}", rng.choice([1, 2, 2, 3, None, 4]), rng.choice([0.0, 9000.0, 60000.0, 90000.0]),
             rng.choice([None, 4.99, 5.0, 5.01, 300.0, 900.0, 900.0]))
            for b in range(25) for p in range(rng.choice([1, 1, 2])) for d in _months(12) if rng.random() > 0.08]
    loans = spark.createDataFrame(
        [(part, borrower, codes[status], str(net + 100), "100", "ND1" if a is None else str(a),
          f"ANNEX2_{'x' * 30}P01_{d:%Y_%m}.csv", dt.datetime(2026, 10, 1)) for d, part, borrower, status, net, a in rows],
        "loan_identifier string, borrower_identifier string, account_status string, current_balance string, "
        "deposit_amount string, arrears_balance string, etl_source_file string, etl_updated timestamp")
    history = arrears.book_b_arrears_history(loans)
    got = [(r.loan_identifier, r.pool_cut_off_date, r.consecutive_months_in_arrears, r.months_in_arrears,
            r.first_date_in_arrears) for r in history.collect()]
    want = book_b_rules(rows)
    assert sorted(got, key=str) == want

    register = arrears.arrears_register(history.limit(0), history).collect()
    assert len(register) == len(want)
    defaults = {}
    for part, cut, _, label, _ in want:
        if label == "default":
            defaults.setdefault(f"B{part[4:].split('-')[0]}", []).append(cut)
    assert all((r.first_default_date, r.last_default_date) ==
               ((min(d), max(d)) if (d := defaults.get(r.borrower_identifier)) else (None, None)) for r in register)
