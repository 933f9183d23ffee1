"""Data-quality checks and audit requests on the delivered tapes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hypotheca.functions import codes
from hypotheca.functions.banding import recode
from hypotheca.functions.parsing import day_month_year, esma_number, iso_date
from hypotheca.functions.rounding import round_half_away
from hypotheca.plans import tapes
from hypotheca.plans.params import as_date, latest_value, month_end
from hypotheca.sources.files import file_cut_off
from hypotheca.plans.sqltext import (BOOK_A_TAPE_SQL, BOOK_B_RECORDS_SQL, esma_num, file_cut_off_sql, file_pool_sql, iso_date_sql,
                                     tiebreak, with_ctes)
from hypotheca.sources.tables import ESMA_TIE_ORDER, Tables


# What balance checks need of the two books.
BALANCES_A = ["pool_cut_off_date", "loan_identifier", "current_balance", "retained_amount"]
BALANCES_B = ["current_balance", "deposit_amount"]

def _text_amount(col: str):
    """Amount text as a number; no-data codes and text with letters are skipped."""
    c = F.col(col)
    return F.when(~c.startswith("ND") & ~c.rlike("[A-Za-z]"), F.trim(c).try_cast("double"))


def _book_of_key():
    return F.when(F.col("loan_identifier").contains("-"), F.lit("A")).otherwise(F.lit("B"))


def control_totals(ecb_raw: DataFrame, esma_loans: DataFrame) -> DataFrame:
    """Rows, parts and balance per layer, book and cut-off: the raw text tape,
    the typed tape and the raw ESMA records side by side."""
    raw = ecb_raw.select(F.lit("ecb_raw").alias("layer"), _book_of_key().alias("book"),
                         day_month_year("pool_cut_off_date").alias("cut_off"), "loan_identifier",
                         _text_amount("current_balance").alias("balance"))
    typed = tapes.book_a_tape(ecb_raw, BALANCES_A).select(
        F.lit("ecb_typed").alias("layer"), _book_of_key().alias("book"),
        F.col("pool_cut_off_date").alias("cut_off"), "loan_identifier", F.col("current_balance").alias("balance"))
    esma = esma_loans.select(F.lit("esma_raw").alias("layer"), _book_of_key().alias("book"),
                             file_cut_off("etl_source_file").alias("cut_off"), "loan_identifier",
                             _text_amount("current_balance").alias("balance"))
    return (raw.unionByName(typed).unionByName(esma).groupBy("layer", "book", "cut_off")
            .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("loan_identifier").alias("parts"),
                 F.sum("balance").alias("balance")))


def gross_net_balances(tape_a: DataFrame, records_b: DataFrame) -> DataFrame:
    """Parts, gross and net balance per book and month, summed as exact decimals."""
    a = tape_a.select(F.lit("A").alias("book"), F.col("pool_cut_off_date").alias("cut_off"),
                      F.col("current_balance").cast("decimal(18,2)").alias("gross"),
                      F.coalesce(F.col("retained_amount").cast("decimal(18,2)"), F.lit(0).cast("decimal(18,2)"))
                      .alias("deposit"))
    b = records_b.select(F.lit("B").alias("book"), "cut_off",
                         esma_number("current_balance", "decimal(18,2)").alias("gross"),
                         F.coalesce(esma_number("deposit_amount", "decimal(18,2)"), F.lit(0).cast("decimal(18,2)"))
                         .alias("deposit"))
    return (a.unionByName(b).groupBy("book", "cut_off")
            .agg(F.count(F.lit(1)).alias("parts"), F.sum("gross").cast("decimal(28,2)").alias("gross"),
                 F.sum(F.col("gross") - F.col("deposit")).cast("decimal(28,2)").alias("net")))


def exposure_rollforward(tape_a: DataFrame, records_b: DataFrame) -> DataFrame:
    """Gross balance of each book from one delivered cut-off to the next:
    opening, new parts, increases, repayments, parts that left, closing.

    Every balance counts once at its own cut-off and once at the next one, so one
    shuffle on the part brings both sides of a month together."""
    money = "decimal(28,2)"
    parts = (tape_a.select(F.lit("A").alias("book"), F.col("pool_cut_off_date").alias("cut_off"), "loan_identifier",
                           F.col("current_balance").cast("decimal(18,2)").alias("gross"))
             .unionByName(records_b.select(F.lit("B").alias("book"), "cut_off", "loan_identifier",
                                           esma_number("current_balance", "decimal(18,2)").alias("gross")))
             .where(F.col("cut_off").isNotNull()))
    w = Window.partitionBy("book").orderBy("cut_off")  # one row per delivered month
    months = parts.select("book", "cut_off").distinct().select(
        "book", "cut_off", F.lag("cut_off").over(w).alias("previous_cut_off"), F.lead("cut_off").over(w).alias("_next"))
    held = parts.where(F.col("gross") != 0).join(months, ["book", "cut_off"])
    none = F.lit(None).cast("decimal(18,2)")
    sides = held.select("book", "cut_off", "loan_identifier", F.col("gross").alias("now"), none.alias("before")).unionByName(
        held.where(F.col("_next").isNotNull()).select("book", F.col("_next").alias("cut_off"), "loan_identifier",
                                                      none.alias("now"), F.col("gross").alias("before")))
    pairs = sides.groupBy("book", "cut_off", "loan_identifier").agg(F.max("now").alias("now"), F.max("before").alias("before"))
    change = F.col("now") - F.col("before")
    sums = pairs.groupBy("book", "cut_off").agg(
        F.sum("before").alias("opening"), F.sum(F.when(F.col("before").isNull(), F.col("now"))).alias("new_parts"),
        F.sum(F.when(change > 0, change)).alias("increases"), F.sum(F.when(change < 0, -change)).alias("repayments"),
        F.sum(F.when(F.col("now").isNull(), F.col("before"))).alias("left_parts"), F.sum("now").alias("closing"))
    amounts = ["opening", "new_parts", "increases", "repayments", "left_parts", "closing"]
    return months.where(F.col("previous_cut_off").isNotNull()).join(sums, ["book", "cut_off"], "left").select(
        "book", "cut_off", "previous_cut_off", *[F.coalesce(F.col(c), F.lit(0)).cast(money).alias(c) for c in amounts])


def code_domain(esma_loans: DataFrame) -> DataFrame:
    """Frequency of each account-status code in book B and whether it is a valid ESMA code."""
    b = esma_loans.where(F.col("etl_source_file").startswith("ANNEX2_"))
    return (b.groupBy("account_status").agg(F.count(F.lit(1)).alias("row_count"))
            .withColumn("in_domain", F.coalesce(F.col("account_status").isin(codes.ACCOUNT_STATUS_DOMAIN),
                                                F.lit(False))))


def duplicate_keys(ecb_raw: DataFrame) -> DataFrame:
    """Keys of the raw tape delivered more than once, with copies and distinct versions.

    Versions are told apart by the SHA-256 of their text, so whole rows are not moved."""
    keys = ["pool_cut_off_date", "loan_identifier"]
    text = [c for c, kind in ecb_raw.dtypes if kind == "string" and c not in keys]
    others = [c for c in ecb_raw.columns if c not in [*keys, *text]]
    content = F.unhex(F.sha2(F.to_json(F.struct(*text)), 256)).alias("_content")
    versions = ecb_raw.select(*keys, *others, content).groupBy(*keys, *others, "_content").agg(F.count(F.lit(1)).alias("_n"))
    return (versions.groupBy("pool_cut_off_date", "loan_identifier")
            .agg(F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("versions"))
            .where(F.col("copies") > 1))


def negative_balances(records_b: DataFrame) -> DataFrame:
    r = records_b.select("loan_identifier", "cut_off", esma_number("current_balance").alias("current_balance"),
                         F.coalesce(esma_number("deposit_amount"), F.lit(0.0)).alias("deposit"))
    return r.where(F.col("current_balance") < 0).withColumn("net", F.col("current_balance") - F.col("deposit"))


def realised_losses(records_b: DataFrame) -> DataFrame:
    loss = F.trim(F.col("loss_on_sale")).try_cast("double")
    return (records_b.where(F.col("loss_on_sale").isNotNull() & (F.col("loss_on_sale") != "ND5"))
            .select("loan_identifier", "cut_off", loss.alias("loss_on_sale"))
            .where(F.col("loss_on_sale").isNotNull() & (F.col("loss_on_sale") != 0)))


def compare_feeds(tape_a: DataFrame, esma_loans: DataFrame, cut_off) -> DataFrame:
    """Book A's legacy ECB tape beside its ESMA feed for one month."""
    d = F.lit(as_date(cut_off))
    legacy = tape_a.where(F.col("pool_cut_off_date") == d).select(
        "loan_identifier", F.col("current_balance").alias("old_balance"),
        F.col("current_interest_rate").alias("old_rate"),
        F.col("number_months_in_arrears").alias("old_months_arrears"), F.col("account_status").alias("old_status"))
    new = tapes.book_a_esma_records(esma_loans, [
        "current_balance", "account_status", "current_interest_rate", "number_months_in_arrears"]).where(F.col("cut_off") == d).select(
        "loan_identifier", esma_number("current_balance").alias("new_balance"),
        esma_number("current_interest_rate").alias("new_rate"),
        round_half_away(esma_number("number_months_in_arrears") / 30).cast("int").alias("new_months_arrears"),
        recode(F.when(~F.col("account_status").startswith("ND"), F.col("account_status")),
               codes.LEGACY_ACCOUNT_STATUS).alias("new_status"))
    return legacy.join(new, "loan_identifier", "left").select(
        "loan_identifier", "old_balance", "new_balance", "old_rate", "new_rate", "old_months_arrears",
        "new_months_arrears", "old_status", "new_status")


def attach_source_balance(tape_a: DataFrame, records_b: DataFrame, cut_off, keys: DataFrame) -> DataFrame:
    """Gross balance and pool of each listed part from whichever book holds it."""
    d = F.lit(as_date(cut_off))
    a = tape_a.where(F.col("pool_cut_off_date") == d).select(
        "loan_identifier", F.col("current_balance").alias("_a_bal"), F.col("pool_identifier").alias("_a_pool"))
    b = records_b.where(F.col("cut_off") == d).select(
        "loan_identifier", esma_number("current_balance").alias("_b_bal"), F.col("pool").alias("_b_pool"))
    k = keys.select("loan_identifier").distinct()
    j = k.join(a, "loan_identifier", "left").join(b, "loan_identifier", "left")
    return j.select("loan_identifier",
                    F.when(F.col("_a_bal").isNotNull(), F.lit("A")).when(F.col("_b_bal").isNotNull(), F.lit("B"))
                    .alias("book"),
                    F.coalesce("_a_pool", "_b_pool").alias("pool"),
                    F.coalesce("_a_bal", "_b_bal").alias("balance"))


def purchase_summary(records_b: DataFrame, cut_off) -> DataFrame:
    """Parts added to the pool in the cut-off's month: counts and balances."""
    d = as_date(cut_off)
    added = iso_date("pool_additional_date")
    p = records_b.where((F.col("cut_off") == F.lit(d)) & (F.last_day(added) == F.lit(month_end(d))))
    g = p.agg(F.count(F.lit(1)).alias("parts"), F.count_distinct("borrower_identifier").alias("borrowers"),
              F.sum(esma_number("original_balance")).alias("original"),
              F.sum(esma_number("current_balance")).alias("gross"),
              F.sum(esma_number("deposit_amount")).alias("deposit"))
    return g.withColumn("net", F.col("gross") - F.col("deposit"))


# ---------------------------------------------------------------- jobs

def control_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return control_totals(t.ecb_tape_raw, t.esma_loans_raw)


def gross_net_balances_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return gross_net_balances(tapes.book_a_tape(t.ecb_tape_raw, BALANCES_A),
                             tapes.book_b_records(t.esma_loans_raw, BALANCES_B))


def exposure_rollforward_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return exposure_rollforward(tapes.book_a_tape(t.ecb_tape_raw, BALANCES_A),
                               tapes.book_b_records(t.esma_loans_raw, BALANCES_B))


def code_domain_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return code_domain(Tables(spark, data_dir).esma_loans_raw)


def duplicate_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_keys(Tables(spark, data_dir).ecb_tape_raw)


def negative_balances_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return negative_balances(tapes.book_b_records(Tables(spark, data_dir).esma_loans_raw, BALANCES_B))


def realised_losses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return realised_losses(tapes.book_b_records(Tables(spark, data_dir).esma_loans_raw, ["loss_on_sale"]))


def compare_feeds_job(spark: SparkSession, data_dir: str, cut_off=None) -> DataFrame:
    """Legacy tape against the ESMA feed in the latest month both exist (or a given month)."""
    t = Tables(spark, data_dir)
    tape = tapes.book_a_tape(t.ecb_tape_raw, ["account_status", "current_interest_rate", "number_months_in_arrears"])
    if cut_off is None:
        cut_off = latest_value(tapes.book_a_esma_records(t.esma_loans_raw, []), "cut_off")
    return compare_feeds(tape, t.esma_loans_raw, cut_off)


def attach_source_balance_job(spark: SparkSession, data_dir: str, cut_off=None, keys=None) -> DataFrame:
    """Balances for a list of parts. By default the list is every part named in
    the forbearance register and every book A part in default at the cut-off."""
    t = Tables(spark, data_dir)
    tape = tapes.book_a_tape(t.ecb_tape_raw, ["account_status", "pool_identifier"])
    recs = tapes.book_b_records(t.esma_loans_raw, ["current_balance"])
    d = as_date(cut_off) if cut_off else tapes.latest_raw_cut_off(Tables(spark, data_dir).ecb_tape_raw)
    if keys is None:
        keys = (t.forbearance_register.select("loan_identifier")
                .unionByName(tape.where((F.col("pool_cut_off_date") == F.lit(d)) & (F.col("account_status") == 3))
                             .select("loan_identifier")))
    elif isinstance(keys, (list, tuple, set)):
        keys = spark.createDataFrame([(k,) for k in keys], "loan_identifier string")
    return attach_source_balance(tape, recs, d, keys)


def purchase_summary_job(spark: SparkSession, data_dir: str, cut_off=None) -> DataFrame:
    recs = tapes.book_b_records(Tables(spark, data_dir).esma_loans_raw, [
        "current_balance", "deposit_amount", "borrower_identifier", "original_balance", "pool_additional_date"])
    d = cut_off or tapes.latest_book_b_cut_off(Tables(spark, data_dir).esma_loans_raw)
    return purchase_summary(recs, d)


# ---------------------------------------------------------------- reference SQL


# Account-status codes of book B as delivered, with domain membership.
CODE_DOMAIN_SQL = f"""
SELECT account_status, count(*) AS row_count,
       coalesce(account_status IN ({", ".join(repr(c) for c in codes.ACCOUNT_STATUS_DOMAIN)}), false) AS in_domain
FROM esma_loans_raw WHERE starts_with(etl_source_file, 'ANNEX2_') GROUP BY account_status
"""

# Raw book A keys delivered more than once.
DUPLICATE_KEYS_SQL = """
SELECT pool_cut_off_date, loan_identifier, count(*) AS copies, count(DISTINCT ecb_tape_raw) AS versions
FROM ecb_tape_raw GROUP BY pool_cut_off_date, loan_identifier HAVING count(*) > 1
"""

# Book B records with a negative balance.
NEGATIVE_BALANCES_SQL = with_ctes(f"""
SELECT loan_identifier, cut_off, bal AS current_balance, dep AS deposit, bal - dep AS net FROM (
  SELECT loan_identifier, cut_off, {esma_num('current_balance')} AS bal,
         coalesce({esma_num('deposit_amount')}, 0) AS dep FROM recs)
WHERE bal < 0
""", recs=BOOK_B_RECORDS_SQL)

# Book B records reporting a realised loss on sale.
REALISED_LOSSES_SQL = with_ctes("""
SELECT loan_identifier, cut_off, TRY_CAST(trim(loss_on_sale) AS DOUBLE) AS loss_on_sale FROM recs
WHERE loss_on_sale IS NOT NULL AND loss_on_sale <> 'ND5' AND TRY_CAST(trim(loss_on_sale) AS DOUBLE) <> 0
""", recs=BOOK_B_RECORDS_SQL)

# Parts, gross and net balance per book and month, as exact decimals.
GROSS_NET_BALANCES_SQL = with_ctes(f"""
SELECT book, cut_off, count(*) AS parts, CAST(sum(gross) AS DECIMAL(28,2)) AS gross,
       CAST(sum(gross - deposit) AS DECIMAL(28,2)) AS net
FROM (
  SELECT 'A' AS book, pool_cut_off_date AS cut_off, CAST(current_balance AS DECIMAL(18,2)) AS gross,
         coalesce(CAST(retained_amount AS DECIMAL(18,2)), 0) AS deposit FROM tape
  UNION ALL
  SELECT 'B', cut_off, {esma_num('current_balance', 'DECIMAL(18,2)')},
         coalesce({esma_num('deposit_amount', 'DECIMAL(18,2)')}, 0) FROM recs)
GROUP BY book, cut_off
""", tape=BOOK_A_TAPE_SQL, recs=BOOK_B_RECORDS_SQL)

# Purchases of the latest book B month: parts added to the pool in that month.
PURCHASE_SUMMARY_SQL = with_ctes(f"""
SELECT count(*) AS parts, count(DISTINCT borrower_identifier) AS borrowers,
  sum({esma_num('original_balance')}) AS original, sum({esma_num('current_balance')}) AS gross,
  sum({esma_num('deposit_amount')}) AS deposit,
  sum({esma_num('current_balance')}) - sum({esma_num('deposit_amount')}) AS net
FROM recs
WHERE cut_off = (SELECT max(cut_off) FROM recs)
  AND last_day({iso_date_sql('pool_additional_date')}) = (SELECT max(cut_off) FROM recs)
""", recs=BOOK_B_RECORDS_SQL)

_TEXT_AMOUNT = ("CASE WHEN NOT starts_with(current_balance, 'ND') AND NOT regexp_matches(current_balance, '[A-Za-z]') "
                "THEN TRY_CAST(trim(current_balance) AS DOUBLE) END")
_RAW_CUT = ("CASE WHEN regexp_matches(regexp_replace(trim(pool_cut_off_date), '[./]', '-', 'g'), "
            "'^[0-9]{2}-[0-9]{2}-[0-9]{4}$') THEN CAST(try_strptime(regexp_replace(trim(pool_cut_off_date), "
            "'[./]', '-', 'g'), '%d-%m-%Y') AS DATE) END")
_BOOK = "CASE WHEN contains(loan_identifier, '-') THEN 'A' ELSE 'B' END"

# Rows, parts and balance per layer, book and cut-off.
CONTROL_TOTALS_SQL = with_ctes(f"""
SELECT layer, book, cut_off, count(*) AS row_count, count(DISTINCT loan_identifier) AS parts, sum(balance) AS balance
FROM (
  SELECT 'ecb_raw' AS layer, {_BOOK} AS book, {_RAW_CUT} AS cut_off, loan_identifier, {_TEXT_AMOUNT} AS balance
  FROM ecb_tape_raw
  UNION ALL
  SELECT 'ecb_typed', {_BOOK}, pool_cut_off_date, loan_identifier, current_balance FROM tape
  UNION ALL
  SELECT 'esma_raw', {_BOOK}, {file_cut_off_sql()}, loan_identifier, {_TEXT_AMOUNT} FROM esma_loans_raw)
GROUP BY layer, book, cut_off
""", tape=BOOK_A_TAPE_SQL)

_BOOK_A_ESMA_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY loan_identifier, cut_off
                               ORDER BY etl_updated DESC, {tiebreak(ESMA_TIE_ORDER)}) AS rn
  FROM (SELECT *, {file_cut_off_sql()} AS cut_off, {file_pool_sql()} AS pool FROM esma_loans_raw
        WHERE regexp_matches(etl_source_file, '^[0-9]{{6}}')))
WHERE rn = 1
"""

# Legacy tape beside the ESMA feed of book A in the latest month both exist.
COMPARE_FEEDS_SQL = with_ctes(f"""
SELECT l.loan_identifier, l.current_balance AS old_balance, n.new_balance, l.current_interest_rate AS old_rate,
       n.new_rate, l.number_months_in_arrears AS old_months_arrears, n.new_months_arrears,
       l.account_status AS old_status, n.new_status
FROM (SELECT * FROM tape WHERE pool_cut_off_date = (SELECT max(cut_off) FROM ar)) l
LEFT JOIN (
  SELECT loan_identifier, {esma_num('current_balance')} AS new_balance,
         {esma_num('current_interest_rate')} AS new_rate,
         CAST(round(CAST({esma_num('number_months_in_arrears')} / 30 AS DECIMAL(38,10)), 0) AS INTEGER)
           AS new_months_arrears,
         CASE WHEN starts_with(account_status, 'ND') THEN NULL
              ELSE CASE account_status WHEN 'PERF' THEN 1 WHEN 'ARRE' THEN 2 WHEN 'DFLT' THEN 3 WHEN 'RDMD' THEN 4 END
         END AS new_status
  FROM ar WHERE cut_off = (SELECT max(cut_off) FROM ar)) n USING (loan_identifier)
""", tape=BOOK_A_TAPE_SQL, ar=_BOOK_A_ESMA_SQL)

# Balances and pools of the register's parts and book A's defaulted parts at the latest cut-off.
ATTACH_SOURCE_BALANCE_SQL = with_ctes(f"""
SELECT k.loan_identifier,
       CASE WHEN a.a_bal IS NOT NULL THEN 'A' WHEN b.b_bal IS NOT NULL THEN 'B' END AS book,
       coalesce(a.a_pool, b.b_pool) AS pool, coalesce(a.a_bal, b.b_bal) AS balance
FROM (SELECT DISTINCT loan_identifier FROM (
        SELECT loan_identifier FROM forbearance_register
        UNION ALL SELECT loan_identifier FROM tape
        WHERE pool_cut_off_date = (SELECT max(pool_cut_off_date) FROM tape) AND account_status = 3)) k
LEFT JOIN (SELECT loan_identifier, current_balance AS a_bal, pool_identifier AS a_pool FROM tape
           WHERE pool_cut_off_date = (SELECT max(pool_cut_off_date) FROM tape)) a USING (loan_identifier)
LEFT JOIN (SELECT loan_identifier, {esma_num('current_balance')} AS b_bal, pool AS b_pool FROM recs
           WHERE cut_off = (SELECT max(pool_cut_off_date) FROM tape)) b USING (loan_identifier)
""", tape=BOOK_A_TAPE_SQL, recs=BOOK_B_RECORDS_SQL)

# Roll-forward of both books' gross balance between delivered cut-offs.
EXPOSURE_ROLLFORWARD_SQL = with_ctes(f"""
SELECT m.book, m.cut_off, m.prev AS previous_cut_off,
       coalesce(sum(o.gross), 0) AS opening, coalesce(sum(c.gross) FILTER (o.gross IS NULL), 0) AS new_parts,
       coalesce(sum(c.gross - o.gross) FILTER (c.gross > o.gross), 0) AS increases,
       coalesce(sum(o.gross - c.gross) FILTER (c.gross < o.gross), 0) AS repayments,
       coalesce(sum(o.gross) FILTER (c.gross IS NULL), 0) AS left_parts, coalesce(sum(c.gross), 0) AS closing
FROM (SELECT *, lag(cut_off) OVER (PARTITION BY book ORDER BY cut_off) AS prev FROM (SELECT DISTINCT book, cut_off FROM parts)) m
JOIN (SELECT DISTINCT book, loan_identifier FROM parts) l ON l.book = m.book
LEFT JOIN parts o ON o.book = m.book AND o.cut_off = m.prev AND o.loan_identifier = l.loan_identifier AND o.gross <> 0
LEFT JOIN parts c ON c.book = m.book AND c.cut_off = m.cut_off AND c.loan_identifier = l.loan_identifier AND c.gross <> 0
WHERE m.prev IS NOT NULL GROUP BY ALL
""", tape=BOOK_A_TAPE_SQL, recs=BOOK_B_RECORDS_SQL, parts=f"""
SELECT 'A' AS book, pool_cut_off_date AS cut_off, loan_identifier, CAST(current_balance AS DECIMAL(18,2)) AS gross
FROM tape WHERE pool_cut_off_date IS NOT NULL
UNION ALL SELECT 'B', cut_off, loan_identifier, {esma_num('current_balance', 'DECIMAL(18,2)')} FROM recs
WHERE cut_off IS NOT NULL""")
