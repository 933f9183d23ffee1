"""Arrears state per part and month, and the reports built on it.

The arrears state of a month depends on the state of the month before: a
counter of consecutive months in arrears, and a ``default`` label that sticks
while the borrower stays in arrears. Three forms are provided:

* ``next_state`` is the rule for one part and month; ``monthly_state`` applies it
  to a stored previous month;
* ``arrears_history`` replays every cut-off at once with windows over each
  part's months, so a rerun recomputes all later months without a driver loop;
* ``probation_states`` folds ``next_state`` over each part's months, for the rules
  in which a cured default stays on probation.

Borrower totals are an aggregate joined back on (cut-off, borrower), which
adaptive execution splits when one borrower holds a large share of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hypotheca.functions import codes
from hypotheca.functions.banding import recode
from hypotheca.functions.parsing import esma_number
from hypotheca.functions.rounding import round_half_away
from hypotheca.operators.relational import with_group_totals
from hypotheca.plans import tapes
from hypotheca.plans.params import as_date, month_end
from hypotheca.plans.sqltext import BOOK_A_TAPE_SQL, with_ctes
from hypotheca.session import new_work_dir
from hypotheca.sources.sinks import replace_months
from hypotheca.sources.tables import Tables

STATE_COLUMNS = ["pool_cut_off_date", "loan_identifier", "borrower_identifier", "consecutive_months_in_arrears",
                 "months_in_arrears", "arrears_balance_ratio", "arrears_balance_customer_level",
                 "arrears_balance_loan_level", "first_date_in_arrears", "last_arrears_info_date"]


# Below this amount of arrears a part has no arrears state.
LEAST_ARREARS = 5


def arrears_inputs(tape: DataFrame, in_arrears_only: bool = False) -> DataFrame:
    """Book A's parts on the books with a positive balance, per cut-off, with the
    arrears ratio. The tape repeats the borrower's arrears on every part; they are
    split evenly here. ``in_arrears_only`` leaves out parts that cannot have a state."""
    parts = (tape.where(F.col("account_status").isNotNull() & (F.col("account_status") != 4)
                        & (F.col("current_balance") > 0))
             .select("pool_cut_off_date", "loan_identifier", "borrower_identifier", "account_status",
                     F.col("current_balance").alias("gross_balance"), "arrears_balance"))
    parts = with_group_totals(parts, ["pool_cut_off_date", "borrower_identifier"],
                              [F.count(F.lit(1)).alias("_parts"), F.sum("gross_balance").alias("_gross")],
                              F.col("arrears_balance") >= LEAST_ARREARS if in_arrears_only else None)
    return parts.select(
        "pool_cut_off_date", "loan_identifier", "borrower_identifier", "account_status",
        F.col("arrears_balance").alias("total_arrears"),
        (F.col("arrears_balance") / F.col("_parts")).alias("part_arrears"),
        round_half_away(F.try_divide(100 * F.col("arrears_balance"), F.col("_gross")), 1).alias("ratio"))


BOOK_B_COLUMNS = ["borrower_identifier", "account_status", "current_balance", "deposit_amount", "arrears_balance"]


def book_b_arrears_inputs(esma_loans: DataFrame, in_arrears_only: bool = False) -> DataFrame:
    """Book B's parts with a positive net balance, per cut-off. Its files give each
    part's own arrears, which are summed to the borrower. ``in_arrears_only`` leaves out
    parts that cannot have a state."""
    records = tapes.book_b_records(esma_loans, BOOK_B_COLUMNS)
    parts = records.select(
        F.col("cut_off").alias("pool_cut_off_date"), "loan_identifier", "borrower_identifier",
        recode(F.col("account_status"), codes.ACCOUNT_STATUS).alias("account_status"),
        esma_number("arrears_balance").alias("part_arrears"),
        (esma_number("current_balance") - F.coalesce(esma_number("deposit_amount"), F.lit(0.0))).alias("_net"))
    parts = with_group_totals(parts.where(F.col("_net") > 0), ["pool_cut_off_date", "borrower_identifier"],
                              [F.sum("part_arrears").alias("total_arrears"), F.sum("_net").alias("_net_sum")],
                              F.col("part_arrears") >= LEAST_ARREARS if in_arrears_only else None)
    return parts.select(
        "pool_cut_off_date", "loan_identifier", "borrower_identifier", "account_status", "total_arrears", "part_arrears",
        round_half_away(F.try_divide(100 * F.col("part_arrears"), F.col("_net_sum")), 1).alias("ratio"))


PROBATION_MONTHS = 12
STATE_TYPE = "struct<cut: date, n: int, label: string, first: date, info: date>"


def next_state(now: Column, before: Column, counts_small_arrears: Column, probation: bool = False) -> Column:
    """A part's arrears state (``STATE_TYPE``) in one month; ``n`` is NULL when it has none.

    ``now`` has the month's inputs, ``before`` the state of the part's last month,
    NULL or of any earlier month. With ``probation``, a part in default whose
    borrower owes nothing any more stays on probation for ``PROBATION_MONTHS``
    after the first such month, or until there are arrears again."""
    cut, total, part, ratio = (now[c] for c in ("pool_cut_off_date", "total_arrears", "part_arrears", "ratio"))
    goes_on = F.coalesce((before["cut"] == F.last_day(F.add_months(cut, -1))) & before["n"].isNotNull(), F.lit(False))
    n = F.when(goes_on, before["n"] + 1).when(counts_small_arrears | (total > 5), F.lit(1))
    first = F.coalesce(F.when(goes_on, before["first"]), F.when(total > 5, cut))
    in_arrears = now["account_status"].isin(2, 3)
    label = (F.when(in_arrears & (n == 3) & (ratio < 1), F.lit("3"))
             .when(in_arrears & (n >= 3) & (ratio >= 1), F.lit("default"))
             .when(in_arrears & (n >= 3), F.lit(">3"))
             .when(goes_on & (before["label"] == "default") & (total > 5), F.lit("default"))
             .otherwise(n.cast("string")))

    def state(n: Column, label: Column, first: Column, info: Column) -> Column:
        return F.struct(cut.alias("cut"), n.alias("n"), label.alias("label"), first.alias("first"), info.alias("info")).cast(STATE_TYPE)

    none = F.lit(None)
    result = (F.when(now["account_status"].isNotNull() & n.isNotNull() & (part >= 5), state(n, label, first, cut))
              .otherwise(state(none, none, none, none)))
    if not probation:
        return result
    cured = goes_on & (total == 0)
    on_probation = (before["label"] == "probation") & (cut <= F.last_day(F.add_months(before["info"], PROBATION_MONTHS)))
    name = F.lit("probation")
    return (F.when(cured & (before["label"] == "default"), state(before["n"] + 1, name, before["first"], cut))
            .when(cured & on_probation, state(F.lit(0), name, before["first"], before["info"])).otherwise(result))


def probation_states(inputs: DataFrame) -> DataFrame:
    """Arrears states at every cut-off under the rules with probation.

    ``inputs`` are both books' ``arrears_inputs`` with their ``book``. A part has one
    row a month, so its months fit one array, and the states are a fold over it."""
    part = ["pool_cut_off_date", "borrower_identifier", "account_status", "total_arrears", "part_arrears", "ratio"]

    def with_next(states: Column, month: Column) -> Column:
        # The last state is bound once by the inner function; there is none before the first month.
        last = F.array(F.get(states, F.size(states) - 1))
        return F.concat(states, F.transform(last, lambda before: next_state(month, before, F.col("book") == "B", True)))

    folded = inputs.groupBy("book", "loan_identifier").agg(F.sort_array(F.collect_list(F.struct(*part))).alias("month"))
    folded = folded.withColumn("state", F.aggregate("month", F.array().cast(f"array<{STATE_TYPE}>"), with_next))
    months = folded.select("book", "loan_identifier", F.explode(F.arrays_zip("month", "state")).alias("m")).where("m.state.n IS NOT NULL")
    return months.select(
        "book", F.col("m.state.cut").alias("pool_cut_off_date"), "loan_identifier",
        F.col("m.month.borrower_identifier").alias("borrower_identifier"), F.col("m.state.label").alias("months_in_arrears"),
        F.col("m.state.n").alias("consecutive_months_in_arrears"), F.col("m.state.first").alias("first_date_in_arrears"),
        F.col("m.state.info").alias("last_arrears_info_date"))


def arrears_history(tape: DataFrame) -> DataFrame:
    """Book A's arrears states at every cut-off."""
    return _states(arrears_inputs(tape, in_arrears_only=True), counts_small_arrears=False)


def book_b_arrears_history(esma_loans: DataFrame) -> DataFrame:
    """Book B's arrears states at every cut-off. Its counter starts with the part's
    first month in arrears, whatever the borrower's total; the first arrears date
    is only set once that total exceeds five."""
    # A record without a month has no state. Left out here, it is missing from the rows and from the
    # borrowers' totals alike, so that one shuffle of the records serves both.
    inputs = book_b_arrears_inputs(esma_loans, in_arrears_only=True).where(F.col("pool_cut_off_date").isNotNull())
    return _states(inputs, counts_small_arrears=True)


def _states(inp: DataFrame, counts_small_arrears: bool) -> DataFrame:
    """The arrears state machine over every cut-off, starting empty.

    The recursion is solved in closed form with windows over each part's
    months, all inside whole-stage code generation:

    * a *block* is a run of consecutive month-ends in which the part is
      eligible (status known, part arrears of at least 5);
    * a *chain* starts at the first month of a block whose borrower arrears
      exceed 5 (or, with ``counts_small_arrears``, at the block's first month)
      and lasts to the end of the block; chain months are the rows, the counter is
      the month's position in the chain, the first arrears date is the first month
      whose borrower arrears exceed 5;
    * outside status 2 or 3 the label stays ``default`` while the last month
      in status 2 or 3 of the chain was labelled default and every month since
      had borrower arrears above 5.

    Every window is partitioned by part, so one shuffle on the part key
    serves them all. A month that is not eligible ends a block just as a missing one
    does, so ``inp`` may lack such months. ``next_state`` is the same machine for one month.
    """
    by_part = Window.partitionBy("loan_identifier").orderBy("pool_cut_off_date")
    cut = F.col("pool_cut_off_date")
    eligible = (F.col("account_status").isNotNull() & F.col("part_arrears").isNotNull()
                & (F.col("part_arrears") >= LEAST_ARREARS))
    x = inp.withColumns({
        "_eligible": F.coalesce(eligible, F.lit(False)),
        "_consecutive": F.coalesce(F.lag(cut, 1).over(by_part) == F.last_day(F.add_months(cut, -1)), F.lit(False))})
    x = x.withColumn("_prev_eligible", F.coalesce(F.lag("_eligible", 1).over(by_part), F.lit(False)))
    new_block = F.col("_eligible") & ~(F.col("_consecutive") & F.col("_prev_eligible"))
    x = x.withColumn("_block", F.sum(new_block.cast("int")).over(
        by_part.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    x = x.where(F.col("_eligible"))
    by_block = (Window.partitionBy("loan_identifier", "_block").orderBy("pool_cut_off_date")
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    x = x.withColumn("_first", F.min(F.when(F.col("total_arrears") > 5, cut)).over(by_block))
    x = x.withColumn("_chain_start", F.min(cut).over(by_block) if counts_small_arrears else F.col("_first"))
    x = x.where(F.col("_chain_start").isNotNull())
    n = F.months_between(cut, F.col("_chain_start")).cast("int") + 1
    x = x.withColumn("_n", n)
    in_arrears = F.col("account_status").isin(2, 3)
    is_default_rule = F.coalesce(in_arrears & (F.col("_n") >= 3) & (F.col("ratio") >= 1), F.lit(False))
    by_chain = (Window.partitionBy("loan_identifier", "_block").orderBy("pool_cut_off_date")
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    x = x.withColumns({
        "_last_arrears": F.last(F.when(in_arrears, F.struct(cut.alias("c"), is_default_rule.alias("d"))),
                                ignorenulls=True).over(by_chain),
        "_last_low": F.max(F.when(~F.coalesce(F.col("total_arrears") > 5, F.lit(False)), cut)).over(by_chain)})
    sticky = (F.col("_last_arrears").isNotNull() & F.col("_last_arrears.d")
              & (F.col("_last_low").isNull() | (F.col("_last_low") <= F.col("_last_arrears.c"))))
    label = (F.when(in_arrears & (F.col("_n") == 3) & (F.col("ratio") < 1), F.lit("3"))
             .when(in_arrears & (F.col("_n") >= 3) & (F.col("ratio") >= 1), F.lit("default"))
             .when(in_arrears & (F.col("_n") >= 3), F.lit(">3"))
             .when(F.coalesce(sticky, F.lit(False)), F.lit("default"))
             .otherwise(F.col("_n").cast("string")))
    return x.select(
        "pool_cut_off_date", "loan_identifier", "borrower_identifier",
        F.col("_n").alias("consecutive_months_in_arrears"), label.alias("months_in_arrears"),
        F.col("ratio").alias("arrears_balance_ratio"),
        F.col("total_arrears").alias("arrears_balance_customer_level"),
        F.col("part_arrears").alias("arrears_balance_loan_level"),
        F.col("_first").alias("first_date_in_arrears"),
        F.col("pool_cut_off_date").alias("last_arrears_info_date"))


def default_dates(history: DataFrame) -> DataFrame:
    """First and last month each borrower was labelled default."""
    return (history.where(F.col("months_in_arrears") == "default").groupBy("borrower_identifier")
            .agg(F.min("pool_cut_off_date").alias("first_default_date"),
                 F.max("pool_cut_off_date").alias("last_default_date")))


def arrears_register(book_a: DataFrame, book_b: DataFrame) -> DataFrame:
    """Both books' arrears states with each borrower's first and last default month in either book."""
    states = (book_a.select(F.lit("A").alias("book"), *STATE_COLUMNS)
              .unionByName(book_b.select(F.lit("B").alias("book"), *STATE_COLUMNS)))
    return states.join(default_dates(states), "borrower_identifier", "left").select(
        "book", *STATE_COLUMNS, "first_default_date", "last_default_date")


def new_defaults(tape: DataFrame, start, end) -> DataFrame:
    """Parts whose first month in default status (3) falls in [start, end]."""
    first = (tape.where(F.col("account_status") == 3).groupBy("loan_identifier")
             .agg(F.min(F.struct("pool_cut_off_date", "borrower_identifier", "current_balance")).alias("f")))
    return (first.select("loan_identifier", F.col("f.borrower_identifier").alias("borrower_identifier"),
                         F.col("f.pool_cut_off_date").alias("first_default_date"),
                         F.col("f.current_balance").alias("current_balance"))
            .where(F.col("first_default_date").between(F.lit(as_date(start)), F.lit(as_date(end)))))


def forbearance_candidates(history: DataFrame, tape: DataFrame, cut_off) -> DataFrame:
    """Parts at least two months in arrears and still on the books; the
    forbearance flag and date are left for the credit team to set."""
    d = as_date(cut_off)
    act = tapes.active_exposures(tape, d).where(F.col("gross_balance") != 0)
    h = history.where((F.col("pool_cut_off_date") == F.lit(d)) & (F.col("consecutive_months_in_arrears") >= 2))
    return (h.select("loan_identifier").join(act, "loan_identifier", "inner")
            .select("pool_cut_off_date", "loan_identifier", "borrower_identifier",
                    F.lit("60 DPD+").alias("eligibility_reason"), F.lit(None).cast("date").alias("forbearance_date"),
                    F.lit(None).cast("string").alias("forbearance_flag"),
                    F.round(F.col("gross_balance").cast("decimal(20,4)"), 2).cast("decimal(18,2)")
                    .alias("forborne_exposure")))


def store_forbearance_candidates(candidates: DataFrame, register_path: str, cut_off) -> DataFrame:
    """Replace the cut-off's candidates in the stored register; earlier
    cut-offs, with their hand-set flags, are untouched."""
    return replace_months(candidates, register_path, "pool_cut_off_date", [as_date(cut_off)])


def arrears_incidence(history: DataFrame, start, end) -> DataFrame:
    """Distinct borrowers per arrears label over a period."""
    return (history.where(F.col("pool_cut_off_date").between(F.lit(as_date(start)), F.lit(as_date(end))))
            .groupBy("months_in_arrears").agg(F.count_distinct("borrower_identifier").alias("borrowers")))


def trailing_defaults(history: DataFrame, date, years: int) -> DataFrame:
    """Distinct borrowers labelled default from the month-end ``12*years``
    months before ``date`` up to ``date``, both included."""
    d = as_date(date)
    start = month_end(d, -12 * years)
    return (history.where((F.col("months_in_arrears") == "default")
                          & F.col("pool_cut_off_date").between(F.lit(start), F.lit(d)))
            .agg(F.count_distinct("borrower_identifier").alias("defaulted_borrowers")))


# ---------------------------------------------------------------- jobs

def _tape(spark, data_dir):
    return tapes.book_a_tape(Tables(spark, data_dir).ecb_tape_raw, tapes.EXPOSURE_TAPE_COLUMNS)


def arrears_history_job(spark: SparkSession, data_dir: str, path: str | None = None, from_cut_off=None) -> DataFrame:
    """Run the state machine and store each month's state at ``path`` (default: a
    new table); ``from_cut_off`` rewrites only that month and later ones."""
    return store_arrears_history(arrears_history(_tape(spark, data_dir)), path or new_work_dir(spark, "arrears_history"),
                                 from_cut_off)


def arrears_register_build_job(spark: SparkSession, data_dir: str, path: str | None = None,
                               from_cut_off=None) -> DataFrame:
    """Both books' monthly arrears states, stored at ``path`` (default: a new table);
    ``from_cut_off`` rewrites only that month and later ones. Default dates span the
    whole history, so they are derived from the stored states when these are read."""
    loans = Tables(spark, data_dir).esma_loans_raw
    path = path or new_work_dir(spark, "arrears_register")
    stored = [store_arrears_history(history, f"{path}/{book}", from_cut_off) for book, history in
              (("book_a", arrears_history(_tape(spark, data_dir))), ("book_b", book_b_arrears_history(loans)))]
    return arrears_register(*stored)


def probation_register_build_job(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Both books' monthly arrears states with probation, stored per cut-off at ``path`` (default: a new table)."""
    inputs = arrears_inputs(_tape(spark, data_dir)).withColumn("book", F.lit("A")).unionByName(
        book_b_arrears_inputs(Tables(spark, data_dir).esma_loans_raw).withColumn("book", F.lit("B")))
    return replace_months(probation_states(inputs), path or new_work_dir(spark, "probation_register"), "pool_cut_off_date")


def default_dates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return default_dates(arrears_history(_tape(spark, data_dir)))


def new_defaults_job(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Parts first in default within the period (default: the last six cut-offs)."""
    tape = _tape(spark, data_dir)
    e = as_date(end) if end else tapes.latest_raw_cut_off(Tables(spark, data_dir).ecb_tape_raw)
    s = as_date(start) if start else month_end(e, -5)
    return new_defaults(tape, s, e)


def forbearance_candidates_job(spark: SparkSession, data_dir: str, cut_off=None, path: str | None = None) -> DataFrame:
    """Replace one cut-off's candidates (default: the latest) in the register at
    ``path`` (default: a new one); returns them as stored."""
    tape = _tape(spark, data_dir)
    d = cut_off or tapes.latest_raw_cut_off(Tables(spark, data_dir).ecb_tape_raw)
    stored = store_forbearance_candidates(forbearance_candidates(arrears_history(tape), tape, d),
                                          path or new_work_dir(spark, "forbearance_register"), d)
    return stored.where(F.col("pool_cut_off_date") == F.lit(as_date(d)))


def arrears_incidence_job(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Borrowers per label over a period (default: the whole delivered history)."""
    tape = _tape(spark, data_dir)
    s = start or tape.agg(F.min("pool_cut_off_date")).first()[0]
    e = end or tapes.latest_raw_cut_off(Tables(spark, data_dir).ecb_tape_raw)
    return arrears_incidence(arrears_history(tape), s, e)


def trailing_defaults_job(spark: SparkSession, data_dir: str, date=None, years: int = 1) -> DataFrame:
    tape = _tape(spark, data_dir)
    d = date or tapes.latest_raw_cut_off(Tables(spark, data_dir).ecb_tape_raw)
    return trailing_defaults(arrears_history(tape), d, years)


def store_arrears_history(history: DataFrame, path: str, from_cut_off=None) -> DataFrame:
    """Store the monthly states so the next month's run can read its previous
    month. With ``from_cut_off``, only that month and later months are
    rewritten (a rerun from a corrected month); earlier months stay."""
    return replace_months(history, path, "pool_cut_off_date", since=as_date(from_cut_off))


# ---------------------------------------------------------------- reference SQL


# Book A parts first in default status within the last six cut-offs.
NEW_DEFAULTS_SQL = with_ctes("""
SELECT loan_identifier, borrower_identifier, first_default_date, current_balance FROM (
  SELECT loan_identifier, min(pool_cut_off_date) AS first_default_date,
         arg_min(borrower_identifier, pool_cut_off_date) AS borrower_identifier,
         arg_min(current_balance, pool_cut_off_date) AS current_balance
  FROM tape WHERE account_status = 3 GROUP BY loan_identifier)
WHERE first_default_date BETWEEN (SELECT last_day(max(pool_cut_off_date) - INTERVAL 5 MONTH) FROM tape)
                             AND (SELECT max(pool_cut_off_date) FROM tape)
""", tape=BOOK_A_TAPE_SQL)

_INPUTS_SQL = with_ctes("""
SELECT p.pool_cut_off_date, p.loan_identifier, p.borrower_identifier, p.account_status,
       p.arrears_balance AS total_arrears, p.arrears_balance / b.parts AS part_arrears,
       CAST(round(CAST(100 * p.arrears_balance / nullif(b.gross, 0) AS DECIMAL(38,10)), 1) AS DOUBLE) AS ratio,
       row_number() OVER (PARTITION BY p.loan_identifier ORDER BY p.pool_cut_off_date) AS pos
FROM pos p JOIN (SELECT pool_cut_off_date, borrower_identifier, count(*) AS parts, sum(current_balance) AS gross
                 FROM pos GROUP BY 1, 2) b USING (pool_cut_off_date, borrower_identifier)
""", tape=BOOK_A_TAPE_SQL, pos="""
SELECT * FROM tape WHERE account_status IS NOT NULL AND account_status <> 4 AND current_balance > 0""")


def _month_sql(goes_on: str, source: str) -> str:
    """One month of each part; ``p`` is its month before, if the state ``goes_on``."""
    return f"""
SELECT loan_identifier, pos, pool_cut_off_date, borrower_identifier, total_arrears, part_arrears, ratio,
       CASE WHEN has_row THEN n END AS n,
       CASE WHEN NOT has_row THEN NULL WHEN account_status IN (2, 3) AND n = 3 AND ratio < 1 THEN '3'
            WHEN account_status IN (2, 3) AND n >= 3 AND ratio >= 1 THEN 'default'
            WHEN account_status IN (2, 3) AND n >= 3 THEN '>3'
            WHEN goes_on AND last_label = 'default' AND total_arrears > 5 THEN 'default'
            ELSE CAST(n AS VARCHAR) END AS label,
       CASE WHEN NOT has_row THEN NULL WHEN goes_on THEN last_first ELSE pool_cut_off_date END AS first
FROM (SELECT *, coalesce(account_status IS NOT NULL AND n IS NOT NULL AND part_arrears >= 5, false) AS has_row
      FROM (SELECT x.*, p.label AS last_label, p.first AS last_first, {goes_on} AS goes_on,
                   CASE WHEN {goes_on} THEN p.n + 1 WHEN x.total_arrears > 5 THEN 1 END AS n
            FROM {source}))"""


_NO_MONTH = "(SELECT NULL::INTEGER AS n, NULL::VARCHAR AS label, NULL::DATE AS first)"

# The arrears state machine: each month of a part reads the part's month before, however many there are.
ARREARS_HISTORY_SQL = f"""
WITH RECURSIVE inp AS ({_INPUTS_SQL}), state AS (
{_month_sql("false", f"inp x, {_NO_MONTH} p WHERE x.pos = 1")}
UNION ALL
{_month_sql("(p.n IS NOT NULL AND p.pool_cut_off_date = last_day(x.pool_cut_off_date - INTERVAL 1 MONTH))",
            "state p JOIN inp x ON x.loan_identifier = p.loan_identifier AND x.pos = p.pos + 1")})
SELECT pool_cut_off_date, loan_identifier, borrower_identifier, n AS consecutive_months_in_arrears,
       label AS months_in_arrears, ratio AS arrears_balance_ratio, total_arrears AS arrears_balance_customer_level,
       part_arrears AS arrears_balance_loan_level, first AS first_date_in_arrears,
       pool_cut_off_date AS last_arrears_info_date
FROM state WHERE n IS NOT NULL
"""

# First and last default month per borrower.
DEFAULT_DATES_SQL = f"""
SELECT borrower_identifier, min(pool_cut_off_date) AS first_default_date, max(pool_cut_off_date) AS last_default_date
FROM ({ARREARS_HISTORY_SQL}) WHERE months_in_arrears = 'default' GROUP BY borrower_identifier
"""

# Distinct borrowers per label over the delivered history.
ARREARS_INCIDENCE_SQL = f"""
SELECT months_in_arrears, count(DISTINCT borrower_identifier) AS borrowers
FROM ({ARREARS_HISTORY_SQL}) GROUP BY months_in_arrears
"""

# Distinct defaulted borrowers over the year up to the latest cut-off.
TRAILING_DEFAULTS_SQL = with_ctes(f"""
SELECT count(DISTINCT borrower_identifier) AS defaulted_borrowers FROM ({ARREARS_HISTORY_SQL})
WHERE months_in_arrears = 'default'
  AND pool_cut_off_date BETWEEN (SELECT last_day(max(pool_cut_off_date) - INTERVAL 12 MONTH) FROM tape)
                            AND (SELECT max(pool_cut_off_date) FROM tape)
""", tape=BOOK_A_TAPE_SQL)

# Forbearance candidates at the latest cut-off.
FORBEARANCE_CANDIDATES_SQL = with_ctes(f"""
SELECT t.pool_cut_off_date, t.loan_identifier, t.borrower_identifier, '60 DPD+' AS eligibility_reason,
       NULL::DATE AS forbearance_date, NULL::VARCHAR AS forbearance_flag,
       CAST(round(CAST(t.current_balance AS DECIMAL(20,4)), 2) AS DECIMAL(18,2)) AS forborne_exposure
FROM (SELECT * FROM ({ARREARS_HISTORY_SQL}) WHERE consecutive_months_in_arrears >= 2) h
JOIN tape t ON t.loan_identifier = h.loan_identifier AND t.pool_cut_off_date = h.pool_cut_off_date
WHERE t.pool_cut_off_date = (SELECT max(pool_cut_off_date) FROM tape)
  AND t.account_status IS NOT NULL AND t.account_status <> 4 AND t.current_balance <> 0
""", tape=BOOK_A_TAPE_SQL)
