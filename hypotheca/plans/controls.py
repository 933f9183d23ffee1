"""Lending-policy and data-quality controls on the delivered tapes.

Each control returns the breaching rows for a cut-off, with the thresholds as
arguments. ``monthly_control_suite`` runs them all and stacks the breaches, which
``store_control_breaches`` keeps in one table for a dashboard.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hypotheca.functions.parsing import ecb_date, esma_number, iso_date
from hypotheca.operators.relational import table_latest
from hypotheca.plans import exposure, quality, source, tapes
from hypotheca.plans.params import as_date, month_end
from hypotheca.plans.sqltext import BOOK_B_RECORDS_SQL, esma_num, with_ctes
from hypotheca.session import new_work_dir
from hypotheca.sources.files import file_cut_off
from hypotheca.sources.sinks import replace_months
from hypotheca.sources.tables import Tables

# Nationalities that pass: EU member states, then the EFTA states.
EU_EFTA = ["AT", "BE", "BG", "HR", "CY", "CZ", "DK", "EE", "FI", "FR", "DE", "GR", "HU", "IE", "IT", "LV", "LT",
           "LU", "MT", "NL", "PL", "PT", "RO", "SK", "SI", "ES", "SE",
           "IS", "LI", "NO", "CH"]


# What the controls need of book B's loan records.
CONTROL_COLUMNS = ["current_balance", "deposit_amount", "borrower_identifier", "payment_type", "original_balance",
                   "loan_origination_date", "loan_term"]


def assembled_book_b(records_b: DataFrame, esma_collateral: DataFrame, cut_off) -> DataFrame:
    """Book B records of a cut-off with their collateral records of that delivery."""
    d = F.lit(as_date(cut_off))
    r = records_b.where(F.col("cut_off") == d)
    c = tapes.esma_collateral_records(esma_collateral).where(F.col("cut_off") == d).select(
        "loan_identifier", "cut_off", "pool", "property_identifier",
        F.col("current_valuation_amount").alias("_valuation_text"))
    return r.join(c, ["loan_identifier", "cut_off", "pool"], "inner")


def interest_only_share(assembled: DataFrame, share: float = 0.5, min_term: int = 30) -> DataFrame:
    """Borrowers whose long-term bullet parts exceed ``share`` of their property value."""
    parts = assembled.select("borrower_identifier", "loan_identifier", "payment_type",
                             esma_number("loan_term").alias("loan_term"),
                             esma_number("original_balance").alias("original_balance")).distinct()
    bullet = parts.groupBy("borrower_identifier").agg(F.sum(F.when(
        (F.col("payment_type") == "BLLT") & (F.col("loan_term") > min_term), F.col("original_balance")))
        .alias("bullet_original"))
    props = (assembled.groupBy("borrower_identifier", "property_identifier")
             .agg(F.max(esma_number("_valuation_text")).alias("v"))
             .groupBy("borrower_identifier").agg(F.ceil(F.sum("v")).cast("double").alias("valuation")))
    j = bullet.join(props, "borrower_identifier", "inner")
    return (j.where(F.col("bullet_original") > share * F.col("valuation"))
            .withColumn("share", F.try_divide(F.col("bullet_original"), F.col("valuation"))))


def bullet_over_value(assembled: DataFrame, limit: float = 0.98) -> DataFrame:
    b = assembled.where(F.col("payment_type") == "BLLT")
    per_prop = b.groupBy("loan_identifier", "property_identifier").agg(
        F.max(esma_number("_valuation_text")).alias("v"), F.max(esma_number("original_balance")).alias("ob"))
    per_part = per_prop.groupBy("loan_identifier").agg(F.max("ob").alias("original_balance"),
                                                       F.sum("v").alias("valuation"))
    return per_part.where(F.col("original_balance") > limit * F.col("valuation"))


def multi_property_borrowers(assembled: DataFrame) -> DataFrame:
    return (assembled.groupBy("borrower_identifier").agg(F.count_distinct("property_identifier").alias("properties"))
            .where(F.col("properties") > 1))


def nationality_control(records_b: DataFrame, persons: DataFrame, cut_off, since) -> DataFrame:
    """New borrowers outside the EU and EFTA per origination date; NULL passes."""
    r = records_b.where(F.col("cut_off") == F.lit(as_date(cut_off))).withColumn(
        "loan_origination_date", iso_date("loan_origination_date")).where(
        F.col("loan_origination_date") >= F.lit(as_date(since)))
    p = persons.select(F.col("person_number").cast("string").alias("borrower_identifier"), "nationality")
    j = r.join(p, "borrower_identifier", "inner").where(
        F.col("nationality").isNotNull() & ~F.upper(F.col("nationality")).isin(EU_EFTA))
    return j.groupBy("loan_origination_date").agg(F.count_distinct("borrower_identifier").alias("borrowers"))


def energy_label_from_register(records_b: DataFrame, collateral: DataFrame, cut_off=None) -> DataFrame:
    """Energy label per part from the main collateral of the latest register
    load, at one cut-off or (``None``) every cut-off."""
    reg = table_latest(collateral).where(F.col("is_main") == "T")
    main = (reg.groupBy("loan_number").agg(F.max(F.struct("collateral_id", "property_type_text", "energy_label",
                                                          "construction_year")).alias("m"))
            .select("loan_number", "m.*"))
    if cut_off is not None:
        records_b = records_b.where(F.col("cut_off") == F.lit(as_date(cut_off)))
    parts = records_b.select(F.col("cut_off").alias("pool_cut_off_date"), "loan_identifier",
                             source.loan_of_part(F.col("loan_identifier")).alias("loan_number"))
    j = parts.join(main, "loan_number", "left")
    cls = F.when(F.coalesce(F.lower(F.col("property_type_text")).contains("house"), F.lit(False)), F.lit("house")) \
        .otherwise(F.lit("apartment"))
    lab = F.lower(F.col("energy_label"))
    label = (F.when(F.col("energy_label").isNull(), exposure.imputed_label(cls, F.col("construction_year")))
             .when(lab.contains("gel"), F.lit("G")).when(lab.contains("a"), F.lit("A"))
             .otherwise(F.col("energy_label")))
    return j.select("pool_cut_off_date", "loan_identifier", "collateral_id", cls.alias("property_class"),
                    label.alias("energy_label"))


def monthly_control_suite(spark: SparkSession, data_dir: str, cut_off=None) -> DataFrame:
    """Every control's breaches for one cut-off as (control, cut_off, key, details JSON).

    Of the parts that look like bridge loans those with a longer term are breaches,
    of the account-status codes those outside the domain."""
    t = Tables(spark, data_dir)
    recs = tapes.book_b_records(t.esma_loans_raw, [*CONTROL_COLUMNS, "loss_on_sale"])
    d = as_date(cut_off) if cut_off else tapes.latest_book_b_cut_off(Tables(spark, data_dir).esma_loans_raw)
    asm = assembled_book_b(recs, t.esma_collateral_raw, d)
    booked = source.booked_loans(recs, d)
    since = month_end(d, -12) + dt.timedelta(days=1)
    at_cut_off = recs.where(F.col("cut_off") == F.lit(d))
    delivered = t.esma_loans_raw.where(file_cut_off("etl_source_file") == F.lit(d))
    tape_a = t.ecb_tape_raw.where(ecb_date("pool_cut_off_date", "dmy") == F.lit(d))
    checks = {
        "interest_only_share": (interest_only_share(asm), "borrower_identifier"),
        "bullet_over_value": (bullet_over_value(asm), "loan_identifier"),
        "multi_property_borrowers": (multi_property_borrowers(asm), "borrower_identifier"),
        "nationality_control": (nationality_control(recs, t.persons, d, since), "loan_origination_date"),
        "over_first_valuation": (source.over_first_valuation(recs, t.source_collateral, d), "loan_number"),
        "bridge_over_value": (source.bridge_over_value(t.source_loan_parts, t.source_collateral), "loan_number"),
        "consumer_share": (source.consumer_share(t.source_loan_parts, t.source_collateral), "loan_number"),
        "valuation_evidence": (source.valuation_evidence(t.source_collateral, booked), "collateral_id"),
        "valuation_type_control": (source.valuation_type_control(t.source_collateral, t.source_loan_parts),
                                   "collateral_id"),
        "collateral_country_control": (source.collateral_country_control(t.source_collateral, booked),
                                       "collateral_id"),
        "bridge_loans": (source.bridge_loans(t.source_loan_parts, t.source_collateral)
                         .where(~F.coalesce("term_check", F.lit(False))), "loan_number"),
        "negative_balances": (quality.negative_balances(at_cut_off), "loan_identifier"),
        "realised_losses": (quality.realised_losses(at_cut_off), "loan_identifier"),
        "duplicate_keys": (quality.duplicate_keys(tape_a), "loan_identifier"),
        "code_domain": (quality.code_domain(delivered).where(~F.col("in_domain")), "account_status"),
    }
    out = None
    for name, (df, key) in checks.items():
        rows = df.select(F.lit(name).alias("control"), F.lit(d).alias("cut_off"),
                         F.col(key).cast("string").alias("breach_key"),
                         F.to_json(F.struct(*[F.col(c) for c in df.columns]),
                                   {"ignoreNullFields": "false"}).alias("details"))
        out = rows if out is None else out.unionByName(rows)
    return out


def store_control_breaches(breaches: DataFrame, path: str, cut_off) -> DataFrame:
    """Replace the cut-off's breaches in the dashboard table, also when none are left; returns what is stored."""
    return replace_months(breaches, path, "cut_off", [as_date(cut_off)])


# ---------------------------------------------------------------- jobs

def _recs(spark, data_dir, cut_off):
    t = Tables(spark, data_dir)
    recs = tapes.book_b_records(t.esma_loans_raw, CONTROL_COLUMNS)
    return t, recs, (as_date(cut_off) if cut_off else tapes.latest_book_b_cut_off(t.esma_loans_raw))


def interest_only_share_job(spark: SparkSession, data_dir: str, cut_off=None) -> DataFrame:
    t, recs, d = _recs(spark, data_dir, cut_off)
    return interest_only_share(assembled_book_b(recs, t.esma_collateral_raw, d)).select(
        "borrower_identifier", "bullet_original", "valuation", "share")


def bullet_over_value_job(spark: SparkSession, data_dir: str, cut_off=None) -> DataFrame:
    t, recs, d = _recs(spark, data_dir, cut_off)
    return bullet_over_value(assembled_book_b(recs, t.esma_collateral_raw, d)).select(
        "loan_identifier", "original_balance", "valuation")


def multi_property_borrowers_job(spark: SparkSession, data_dir: str, cut_off=None) -> DataFrame:
    t, recs, d = _recs(spark, data_dir, cut_off)
    return multi_property_borrowers(assembled_book_b(recs, t.esma_collateral_raw, d))


def nationality_control_job(spark: SparkSession, data_dir: str, cut_off=None, since=None) -> DataFrame:
    """Borrowers originated in the twelve months up to the cut-off (or since a date)."""
    t, recs, d = _recs(spark, data_dir, cut_off)
    f = as_date(since) if since else month_end(d, -12) + dt.timedelta(days=1)
    return nationality_control(recs, t.persons, d, f)


def energy_label_from_register_job(spark: SparkSession, data_dir: str, cut_off=None) -> DataFrame:
    t, recs, d = _recs(spark, data_dir, cut_off)
    return energy_label_from_register(recs, t.source_collateral, d).drop("pool_cut_off_date")


def monthly_control_suite_job(spark: SparkSession, data_dir: str, cut_off=None, path: str | None = None) -> DataFrame:
    """Every control's breaches of one cut-off, stored at ``path`` (default: a new table)."""
    d = cut_off or tapes.latest_book_b_cut_off(Tables(spark, data_dir).esma_loans_raw)
    return store_control_breaches(monthly_control_suite(spark, data_dir, d), path or new_work_dir(spark, "control_breaches"), d)


# ---------------------------------------------------------------- reference SQL

_ASSEMBLED_B = with_ctes("""
SELECT r.*, c.property_identifier, c.current_valuation_amount AS valuation_text
FROM recs r JOIN coll c ON r.loan_identifier = c.loan_identifier AND r.cut_off = c.cut_off AND r.pool = c.pool
WHERE r.cut_off = (SELECT max(cut_off) FROM recs)
""", recs=BOOK_B_RECORDS_SQL, coll="""
SELECT DISTINCT *,
  CASE WHEN starts_with(etl_source_file, 'ANNEX2_')
         THEN last_day(CAST(try_strptime(substr(etl_source_file, 42, 7), '%Y_%m') AS DATE))
       WHEN regexp_matches(etl_source_file, '^[0-9]{6}')
         THEN last_day(CAST(try_strptime(substr(etl_source_file, 1, 6), '%Y%m') AS DATE)) END AS cut_off,
  CASE WHEN starts_with(etl_source_file, 'ANNEX2_') THEN substr(etl_source_file, 38, 3)
       WHEN regexp_matches(etl_source_file, '^[0-9]{6}') THEN substr(etl_source_file, 18, 3) END AS pool
FROM esma_collateral_raw""")

# Book B borrowers with more than one distinct property at the latest cut-off.
MULTI_PROPERTY_BORROWERS_SQL = f"""
SELECT borrower_identifier, count(DISTINCT property_identifier) AS properties
FROM ({_ASSEMBLED_B}) GROUP BY borrower_identifier HAVING count(DISTINCT property_identifier) > 1
"""

_EU_EFTA_SQL = ", ".join(f"'{c}'" for c in EU_EFTA)

# New borrowers outside the EU and EFTA per origination date, latest cut-off, twelve months back.
NATIONALITY_CONTROL_SQL = with_ctes(f"""
SELECT orig AS loan_origination_date, count(DISTINCT r.borrower_identifier) AS borrowers
FROM (SELECT *, CASE WHEN regexp_matches(trim(loan_origination_date), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
                     THEN TRY_CAST(trim(loan_origination_date) AS DATE) END AS orig
      FROM recs WHERE cut_off = (SELECT max(cut_off) FROM recs)) r
JOIN persons p ON CAST(p.person_number AS VARCHAR) = r.borrower_identifier
WHERE orig >= (SELECT last_day(max(cut_off) - INTERVAL 12 MONTH) + INTERVAL 1 DAY FROM recs)
  AND p.nationality IS NOT NULL AND upper(p.nationality) NOT IN ({_EU_EFTA_SQL})
GROUP BY orig
""", recs=BOOK_B_RECORDS_SQL)

# Borrowers whose long-term bullet parts exceed half of their property value.
INTEREST_ONLY_SHARE_SQL = f"""
WITH asm AS ({_ASSEMBLED_B}),
parts AS (SELECT DISTINCT borrower_identifier, loan_identifier, payment_type,
                 {esma_num('loan_term')} AS lt, {esma_num('original_balance')} AS ob FROM asm),
bullet AS (SELECT borrower_identifier, sum(CASE WHEN payment_type = 'BLLT' AND lt > 30 THEN ob END) AS bullet_original
           FROM parts GROUP BY 1),
props AS (SELECT borrower_identifier, CAST(ceil(sum(v)) AS DOUBLE) AS valuation FROM (
            SELECT borrower_identifier, property_identifier, max({esma_num('valuation_text')}) AS v
            FROM asm GROUP BY 1, 2) GROUP BY 1)
SELECT borrower_identifier, bullet_original, valuation, bullet_original / nullif(valuation, 0) AS share
FROM bullet JOIN props USING (borrower_identifier) WHERE bullet_original > 0.5 * valuation
"""

# Bullet parts whose original balance exceeds 98% of their properties' value.
BULLET_OVER_VALUE_SQL = f"""
WITH pp AS (SELECT loan_identifier, property_identifier, max({esma_num('valuation_text')}) AS v,
                   max({esma_num('original_balance')}) AS ob
            FROM ({_ASSEMBLED_B}) WHERE payment_type = 'BLLT' GROUP BY 1, 2)
SELECT loan_identifier, max(ob) AS original_balance, sum(v) AS valuation FROM pp GROUP BY 1
HAVING max(ob) > 0.98 * sum(v)
"""

_LABELS_SQL = " ".join(f"WHEN '{k}' THEN {v}" for k, v in exposure.ENERGY_LABELS.items())
_ERA_SQL = ("CASE WHEN construction_year IS NULL THEN 0 "
            + " ".join(f"WHEN construction_year <= {y} THEN {i}" for i, y in enumerate(exposure.ERA_LAST_YEARS))
            + f" ELSE {len(exposure.ERA_LAST_YEARS)} END")

# Energy label of every book B part at the latest cut-off from the main register collateral.
ENERGY_LABEL_FROM_REGISTER_SQL = with_ctes(f"""
SELECT loan_identifier, collateral_id, cls AS property_class,
  CASE WHEN energy_label IS NULL THEN (CASE cls {_LABELS_SQL} END)[({_ERA_SQL}) + 1]
       WHEN contains(lower(energy_label), 'gel') THEN 'G' WHEN contains(lower(energy_label), 'a') THEN 'A'
       ELSE energy_label END AS energy_label
FROM (SELECT p.loan_identifier, reg.collateral_id, reg.energy_label, reg.construction_year,
        CASE WHEN coalesce(contains(lower(reg.property_type_text), 'house'), false) THEN 'house'
             ELSE 'apartment' END AS cls
      FROM (SELECT loan_identifier, TRY_CAST(substr(loan_identifier, 1, 7) AS BIGINT) AS loan_number FROM recs
            WHERE cut_off = (SELECT max(cut_off) FROM recs)) p
      LEFT JOIN reg USING (loan_number))
""", recs=BOOK_B_RECORDS_SQL, reg="""
SELECT * FROM (
  SELECT loan_number, collateral_id, property_type_text, energy_label, construction_year,
         row_number() OVER (PARTITION BY loan_number ORDER BY collateral_id DESC, property_type_text DESC NULLS LAST,
                            energy_label DESC NULLS LAST, construction_year DESC NULLS LAST) AS rn
  FROM source_collateral
  WHERE etl_updated = (SELECT max(etl_updated) FROM source_collateral) AND is_main = 'T')
WHERE rn = 1""")
