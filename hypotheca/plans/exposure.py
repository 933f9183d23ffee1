"""Book A model inputs per part at a cut-off, and the reports that read them.

Borrower-level sums (affordability, totals, loan-to-income) are aggregates
joined back on the borrower key rather than windows, so one borrower with a
large share of the parts is split across tasks by adaptive execution.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hypotheca.functions.banding import band, range_labels
from hypotheca.functions.rounding import round_half_away
from hypotheca.operators.relational import with_group_totals
from hypotheca.plans import tapes
from hypotheca.plans.params import as_date, month_end
from hypotheca.plans.sqltext import BOOK_A_TAPE_SQL, round_sql, with_ctes
from hypotheca.sources.tables import Tables

NHG = 7
BRIDGE_TERM_MONTHS = 24

# Upper edges of the foreclosure-frequency class columns.
LTV_CLASS_EDGES = [65, 85, 95]
TERM_CLASS_EDGES = [8, 12, 17, 25]
DTI_CLASS_EDGES = [20, 30, 40, 50]
LTV_RANGE_EDGES = [40, 50, 60] + list(range(65, 115, 5))
REMAINING_TERM_EDGES = [5, 10, 15, 20, 25]
LTV_TERM_EDGES = [50, 60, 70, 80, 90]
# Report risk class by current LTV: 1 below 60, ..., 6 from 100 or unknown; 0 for NHG.
RISK_CLASS_EDGES = [60, 70, 80, 90, 100]

# Energy label by construction era and property class.
ERA_LAST_YEARS = [1945, 1964, 1974, 1991, 1999, 2005]
ENERGY_LABELS = {
    "house": ["G", "F", "D", "C", "B", "B", "A"],
    "apartment": ["G", "E", "F", "C", "B", "B", "A"],
    "terraced": ["F", "E", "C", "C", "B", "A", "A"],
    "other": ["A", "A", "A", "C", "B", "A", "A"],
}
# Property type codes of each class.
HOUSE_TYPES = [1, 3, 5, 6, 7]
APARTMENT_TYPES = [2]
TERRACED_TYPES = [4]


def months_between_calendar(start: Column, end: Column) -> Column:
    """Calendar months from ``start`` to ``end`` (month boundaries crossed)."""
    return (F.year(end) - F.year(start)) * 12 + (F.month(end) - F.month(start))


def exposure_features(tape: DataFrame, cut_off=None, bridge_months: int = BRIDGE_TERM_MONTHS) -> DataFrame:
    """Active parts of the cut-off (every cut-off when ``None``) with segment,
    bridge flag, income, undrawn amount, guaranteed value, arrears dates and
    remaining term."""
    d = F.col("pool_cut_off_date")
    act = tapes.active_exposures(tape, cut_off)
    is_nhg = F.coalesce(F.col("type_of_guarantee_provider") == NHG, F.lit(False))
    first_arrears = F.when(F.coalesce(F.col("arrears_balance"), F.lit(0.0)) != 0,
                           F.last_day(F.date_add("date_last_current", 15)))
    last_info = F.coalesce(F.col("date_last_in_arrears"), F.when(F.col("date_last_current").isNotNull(), d))
    return act.withColumns({
        "segment": F.when(is_nhg, F.lit("NHG")).otherwise(F.lit("Non-NHG")),
        "is_bridge": F.coalesce(F.col("loan_term") <= bridge_months, F.lit(False)),
        "total_income": F.col("primary_income") + F.coalesce(F.col("secondary_income"), F.lit(0.0)),
        "employment": F.coalesce(F.col("borrowers_employment_status"), F.lit(10)),
        "undrawn": F.col("deposit"),
        "guaranteed_value": F.when(is_nhg, F.greatest(F.lit(0.0), F.col("current_balance")
                                                      - 0.1 * F.col("original_balance"))).otherwise(F.lit(0.0)),
        "first_arrears_date": first_arrears,
        "last_info_date": last_info,
    }).withColumns({
        "arrears_counter": (months_between_calendar(F.col("first_arrears_date"), F.col("last_info_date")) + 1)
        .cast("int"),
        "remaining_term": (F.year("date_of_loan_maturity") - F.year(d)).cast("int"),
    })


EXPOSURE_FEATURE_COLUMNS = ["loan_identifier", "borrower_identifier", "segment", "is_bridge", "total_income",
                            "employment", "undrawn", "guaranteed_value", "first_arrears_date", "last_info_date",
                            "arrears_counter", "remaining_term"]


def property_class(col: Column) -> Column:
    return (F.when(col.isin(HOUSE_TYPES), F.lit("house")).when(col.isin(APARTMENT_TYPES), F.lit("apartment"))
            .when(col.isin(TERRACED_TYPES), F.lit("terraced")).otherwise(F.lit("other")))


def era_index(year: Column) -> Column:
    expr = F.when(year.isNull(), F.lit(0))
    for i, last in enumerate(ERA_LAST_YEARS):
        expr = expr.when(year <= last, F.lit(i))
    return expr.otherwise(F.lit(len(ERA_LAST_YEARS)))


def imputed_label(cls: Column, year: Column) -> Column:
    """Energy label from property class and construction era."""
    idx = era_index(year)
    expr = None
    for name, labels in ENERGY_LABELS.items():
        arr = F.array(*[F.lit(x) for x in labels])
        cond = cls == name
        expr = F.when(cond, F.element_at(arr, idx + 1)) if expr is None else expr.when(cond, F.element_at(arr, idx + 1))
    return expr


def energy_label_from_property(tape: DataFrame, cut_off=None, *with_columns: str) -> DataFrame:
    """Energy label per active part from property class and construction era, beside
    any further columns of the tape."""
    act = tapes.active_exposures(tape, cut_off)
    cls = property_class(F.col("property_type"))
    return act.select("pool_cut_off_date", "loan_identifier", cls.alias("property_class"),
                      imputed_label(cls, F.col("construction_year")).alias("energy_label"), *with_columns)


def borrower_totals(tape: DataFrame, cut_off, bridge_months: int = BRIDGE_TERM_MONTHS) -> DataFrame:
    act = tapes.active_exposures(tape, cut_off)
    g = act.groupBy("borrower_identifier").agg(
        F.count(F.lit(1)).alias("parts"),
        F.sum("original_balance").alias("original_total"),
        F.sum("net_balance").alias("current_total"),
        F.sum("current_valuation_amount").alias("valuation_total"),
        F.sum(F.when(F.col("loan_term") <= bridge_months, F.col("net_balance"))).alias("bridge_total"),
        F.max("arrears_balance").alias("_max_arrears"))
    return g.select("borrower_identifier", "parts", "original_total", "current_total", "valuation_total",
                    "bridge_total",
                    F.round(F.try_divide(100 * F.col("_max_arrears"), F.col("current_total")), 1)
                    .alias("arrears_ratio"))


def risk_weighted_assets(df: DataFrame | None = None, bal: str = "net_balance") -> Column:
    """Standardised RWA: 7.5% for NHG; else 35% plus 40% of the part above 80% of value."""
    b = F.col(bal)
    above = F.coalesce(F.greatest(F.lit(0.0), b - 0.8 * F.col("current_valuation_amount")), F.lit(0.0))
    above = F.when(F.col("current_valuation_amount").isNull(), F.lit(0.0)).otherwise(above)
    return F.when(F.col("type_of_guarantee_provider") == NHG, 0.075 * b).otherwise(0.35 * b + 0.4 * above)


def _greatest0(x: Column) -> Column:
    """``greatest(0, x)`` keeping NULL for a NULL operand."""
    return F.when(x.isNotNull(), F.greatest(F.lit(0.0), x))


def affordability(features: DataFrame, borrower_sums: Sequence[Column] = (), rows: Column | None = None) -> DataFrame:
    """Interest, paydown, redemption, borrower debt service and DTI per part, and
    whatever else is to be summed per borrower and month: one join attaches all sums.
    ``rows`` chooses the parts and months to return; the sums span all parts."""
    bal, u = F.col("net_balance"), F.col("undrawn")
    i = F.col("current_interest_rate") / 1200
    f = features.withColumns({"next_interest": (bal - u) * i})
    f = f.withColumn("paydown", _greatest0(F.col("payment_due") - F.col("next_interest")))
    f = f.withColumns({
        "prev_interest": (bal - u + F.col("paydown")) * i,
        "redemption": F.when(F.col("is_bridge"), F.lit(0.0))
        .otherwise(round_half_away(F.try_divide(F.col("original_balance"), F.col("loan_term")), 2))})
    f = with_group_totals(f, ["pool_cut_off_date", "borrower_identifier"],
                          [F.sum("redemption").alias("_sum_redemption"),
                           F.sum("prev_interest").alias("_sum_prev_interest"), *borrower_sums], rows)
    f = f.withColumn("debt_service", F.when(F.col("is_bridge"), F.lit(0.0))
                     .otherwise(F.col("_sum_redemption") + F.col("_sum_prev_interest")))
    return f.withColumn(
        "dti", F.when(F.col("is_bridge") | (bal == 0), F.lit(0.0))
        .otherwise(F.try_divide(100 * F.col("debt_service"), F.col("total_income") / 12))).drop(
        "_sum_redemption", "_sum_prev_interest")


AFFORDABILITY_COLUMNS = ["loan_identifier", "next_interest", "paydown", "prev_interest", "redemption",
                         "debt_service", "dti"]


def risk_bands(afford: DataFrame, cut_off=None) -> DataFrame:
    """The eight class columns the foreclosure-frequency grids are keyed on."""
    d = F.col("pool_cut_off_date")
    revision = F.try_to_date(F.col("interest_revision_date_1"), "yyyy-MM")
    term_years = months_between_calendar(d, revision) / 12
    dti_class = (F.when(F.col("loan_term").isNull(), F.lit(None).cast("int"))
                 .when(F.col("is_bridge"), F.lit(0))
                 .when(F.col("dti").isNull(), F.lit(5))
                 .otherwise(band(F.col("dti"), DTI_CLASS_EDGES, [1, 2, 3, 4, 5])))
    return afford.withColumns({
        "ltv_class": band(F.col("current_loan_to_value"), LTV_CLASS_EDGES, [1, 2, 3, 4]).cast("int"),
        "term_class": band(term_years, TERM_CLASS_EDGES, [1, 2, 3, 4, 5]).cast("int"),
        "dti_class": dti_class.cast("int"),
        "oltv_class": band(F.col("original_loan_to_value"), LTV_RANGE_EDGES, range_labels(LTV_RANGE_EDGES)),
        "cltv_class": band(F.col("current_loan_to_value"), LTV_RANGE_EDGES, range_labels(LTV_RANGE_EDGES)),
        "remaining_term_class": band(F.col("remaining_term"), REMAINING_TERM_EDGES,
                                     range_labels(REMAINING_TERM_EDGES)),
        "oltv_term_class": band(F.col("original_loan_to_value"), LTV_TERM_EDGES, range_labels(LTV_TERM_EDGES)),
        "cltv_term_class": band(F.col("current_loan_to_value"), LTV_TERM_EDGES, range_labels(LTV_TERM_EDGES)),
    })


RISK_BAND_COLUMNS = ["loan_identifier", "ltv_class", "term_class", "dti_class", "oltv_class", "cltv_class",
                     "remaining_term_class", "oltv_term_class", "cltv_term_class"]


def report_risk_class() -> Column:
    cls = band(F.col("current_loan_to_value"), RISK_CLASS_EDGES, [1, 2, 3, 4, 5, 6], null_label=6)
    return F.when(F.col("type_of_guarantee_provider") == NHG, F.lit(0)).otherwise(cls).cast("int")


def _volume_measures(bridge_months: int = BRIDGE_TERM_MONTHS):
    return [F.round(F.sum("net_balance") / 1000, 2).alias("exposure_k"),
            F.round(F.sum(F.when(F.col("loan_term") <= bridge_months, F.col("net_balance"))) / 1000, 2)
            .alias("bridge_k"),
            F.round(F.sum("deposit") / 1000, 2).alias("off_balance_k")]


def exposure_by_risk_class(tape: DataFrame, cut_off, bridge_months: int = BRIDGE_TERM_MONTHS) -> DataFrame:
    act = tapes.active_exposures(tape, cut_off)
    return (act.withColumn("risk_class", report_risk_class()).groupBy("risk_class")
            .agg(F.count(F.lit(1)).alias("parts"), *_volume_measures(bridge_months)))


def volume_development(tape: DataFrame, cut_offs=None, bridge_months: int = BRIDGE_TERM_MONTHS) -> DataFrame:
    """Volume per cut-off, of all or of a set of cut-offs, in one aggregation."""
    if cut_offs is not None:
        tape = tape.where(F.col("pool_cut_off_date").isin([as_date(x) for x in cut_offs]))
    act = tape.where(F.col("account_status").isNotNull()
                     & (F.col("account_status") != 4) & (F.col("current_balance") != 0)).withColumns({
                         "deposit": F.coalesce(F.col("retained_amount"), F.lit(0.0))}).withColumn(
        "net_balance", F.col("current_balance") - F.col("deposit"))
    return act.groupBy("pool_cut_off_date").agg(
        F.count(F.lit(1)).alias("parts"), F.count_distinct("borrower_identifier").alias("borrowers"),
        *_volume_measures(bridge_months))


def loan_to_income(features: DataFrame) -> DataFrame:
    per_borrower = features.groupBy("borrower_identifier").agg(
        F.sum("net_balance").alias("_balance"), F.max("total_income").alias("_income"))
    per_borrower = per_borrower.withColumn("lti", F.when(F.col("_income") != 0,
                                                         F.try_divide(F.col("_balance"), F.col("_income"))))
    parts = features.select("borrower_identifier", "net_balance").join(
        per_borrower.select("borrower_identifier", "lti"), "borrower_identifier", "left")
    part_side = parts.agg(F.try_divide(F.sum(F.col("net_balance") * F.col("lti")),
                                       F.sum(F.when(F.col("lti").isNotNull(), F.col("net_balance"))))
                          .alias("weighted_lti"))
    borrower_side = per_borrower.agg(F.max("lti").alias("max_lti"), F.count("lti").alias("borrowers"))
    return part_side.crossJoin(borrower_side)


def new_loans(tape: DataFrame, cut_off, since) -> DataFrame:
    return (tape.where((F.col("pool_cut_off_date") == F.lit(as_date(cut_off)))
                       & (F.col("loan_origination_date") >= F.lit(as_date(since))))
            .select("loan_identifier", "borrower_identifier", "loan_origination_date",
                    F.col("original_balance").alias("commitment"), "current_balance"))


def loan_history(tape: DataFrame, prefixes: DataFrame, borrowers: DataFrame) -> DataFrame:
    """Every monthly row of the chosen loans (by identifier prefix) or
    borrowers. Prefix matching is an equi-join on the prefix-length substring,
    one join row per distinct prefix length, so no pair of rows is compared."""
    p = prefixes.select(F.col("prefix")).distinct().withColumn("_len", F.length("prefix"))
    lengths = p.select("_len").distinct()
    keyed = tape.select("pool_cut_off_date", "loan_identifier", "borrower_identifier").distinct()
    by_prefix = (keyed.crossJoin(F.broadcast(lengths))
                 .withColumn("prefix", F.substring(F.col("loan_identifier"), 1, F.col("_len")))
                 .join(p, ["_len", "prefix"], "left_semi")
                 .select("pool_cut_off_date", "loan_identifier"))
    by_borrower = keyed.join(borrowers.select(F.col("borrower_identifier")).distinct(),
                             "borrower_identifier", "left_semi").select("pool_cut_off_date", "loan_identifier")
    chosen = by_prefix.unionByName(by_borrower).distinct()
    return tape.join(chosen, ["pool_cut_off_date", "loan_identifier"], "left_semi").select(
        "pool_cut_off_date", "loan_identifier", "borrower_identifier", "account_status", "current_balance",
        "arrears_balance", "number_months_in_arrears")


# ---------------------------------------------------------------- jobs

# What the jobs need of book A's tape, each list with all before it.
ENERGY_LABEL_INPUTS = ["property_type", "construction_year"]
FEATURE_INPUTS = ["date_of_loan_maturity", "date_last_current", "date_last_in_arrears", "borrowers_employment_status"]
AFFORDABILITY_INPUTS = ["payment_due", "current_interest_rate"]
RISK_BAND_INPUTS = ["original_loan_to_value", "interest_revision_date_1"]
LOAN_HISTORY_INPUTS = ["loan_origination_date", "payment_type", "number_months_in_arrears"]


def _tape_and_date(spark, data_dir, cut_off, columns):
    tape = tapes.book_a_tape(Tables(spark, data_dir).ecb_tape_raw, columns)
    return tape, as_date(cut_off) if cut_off else tapes.latest_raw_cut_off(Tables(spark, data_dir).ecb_tape_raw)


def exposure_features_job(spark: SparkSession, data_dir: str, cut_off=None) -> DataFrame:
    tape, d = _tape_and_date(spark, data_dir, cut_off, FEATURE_INPUTS)
    return exposure_features(tape, d).select(*EXPOSURE_FEATURE_COLUMNS)


def energy_label_from_property_job(spark: SparkSession, data_dir: str, cut_off=None) -> DataFrame:
    tape, d = _tape_and_date(spark, data_dir, cut_off, ENERGY_LABEL_INPUTS)
    return energy_label_from_property(tape, d).drop("pool_cut_off_date")


def borrower_totals_job(spark: SparkSession, data_dir: str, cut_off=None) -> DataFrame:
    tape, d = _tape_and_date(spark, data_dir, cut_off, FEATURE_INPUTS)
    return borrower_totals(tape, d)


def risk_weighted_assets_job(spark: SparkSession, data_dir: str, cut_off=None) -> DataFrame:
    tape, d = _tape_and_date(spark, data_dir, cut_off, ENERGY_LABEL_INPUTS)
    act = tapes.active_exposures(tape, d)
    return act.select("loan_identifier", "net_balance", risk_weighted_assets(act).alias("rwa"))


def affordability_job(spark: SparkSession, data_dir: str, cut_off=None) -> DataFrame:
    tape, d = _tape_and_date(spark, data_dir, cut_off, AFFORDABILITY_INPUTS)
    return affordability(exposure_features(tape, d)).select(*AFFORDABILITY_COLUMNS)


def risk_bands_job(spark: SparkSession, data_dir: str, cut_off=None) -> DataFrame:
    tape, d = _tape_and_date(spark, data_dir, cut_off, RISK_BAND_INPUTS)
    return risk_bands(affordability(exposure_features(tape, d)), d).select(*RISK_BAND_COLUMNS)


def exposure_by_risk_class_job(spark: SparkSession, data_dir: str, cut_off=None) -> DataFrame:
    tape, d = _tape_and_date(spark, data_dir, cut_off, FEATURE_INPUTS)
    return exposure_by_risk_class(tape, d)


def volume_development_job(spark: SparkSession, data_dir: str, cut_offs=None) -> DataFrame:
    """Volume at every delivered cut-off (or at the given ones)."""
    return volume_development(tapes.book_a_tape(Tables(spark, data_dir).ecb_tape_raw, FEATURE_INPUTS), cut_offs)


def loan_to_income_job(spark: SparkSession, data_dir: str, cut_off=None) -> DataFrame:
    tape, d = _tape_and_date(spark, data_dir, cut_off, FEATURE_INPUTS)
    return loan_to_income(exposure_features(tape, d))


def new_loans_job(spark: SparkSession, data_dir: str, cut_off=None, since=None) -> DataFrame:
    """Parts originated in the twelve months up to the cut-off (or since a date)."""
    tape, d = _tape_and_date(spark, data_dir, cut_off, LOAN_HISTORY_INPUTS)
    import datetime as dt
    f = as_date(since) if since else month_end(d, -12) + dt.timedelta(days=1)
    return new_loans(tape, d, f)


def loan_history_job(spark: SparkSession, data_dir: str, prefixes=None, borrowers=None) -> DataFrame:
    """History of chosen loans and borrowers. By default: the loans with a
    part in default and the borrowers with a part in arrears at the latest
    cut-off, as an audit request would choose them."""
    tape, d = _tape_and_date(spark, data_dir, None, LOAN_HISTORY_INPUTS)
    latest = tape.where(F.col("pool_cut_off_date") == F.lit(d))
    if prefixes is None:
        prefixes = latest.where(F.col("account_status") == 3).select(
            F.substring_index("loan_identifier", "-", 1).alias("prefix"))
    elif isinstance(prefixes, (list, tuple, set)):
        prefixes = spark.createDataFrame([(p,) for p in prefixes], "prefix string")
    if borrowers is None:
        borrowers = latest.where(F.col("account_status") == 2).select("borrower_identifier")
    elif isinstance(borrowers, (list, tuple, set)):
        borrowers = spark.createDataFrame([(b,) for b in borrowers], "borrower_identifier string")
    return loan_history(tape, prefixes, borrowers)


# ---------------------------------------------------------------- reference SQL

_ACT = """
SELECT *, current_balance AS gross_balance, coalesce(retained_amount, 0) AS deposit,
       current_balance - coalesce(retained_amount, 0) AS net_balance
FROM tape
WHERE pool_cut_off_date = (SELECT max(pool_cut_off_date) FROM tape)
  AND account_status IS NOT NULL AND account_status <> 4 AND current_balance <> 0
"""

# Book A model inputs per active part at the latest cut-off.
EXPOSURE_FEATURES_SQL = with_ctes("""
SELECT loan_identifier, borrower_identifier,
  CASE WHEN type_of_guarantee_provider = 7 THEN 'NHG' ELSE 'Non-NHG' END AS segment,
  coalesce(loan_term <= 24, false) AS is_bridge,
  primary_income + coalesce(secondary_income, 0) AS total_income,
  coalesce(borrowers_employment_status, 10) AS employment,
  deposit AS undrawn,
  CASE WHEN type_of_guarantee_provider = 7 THEN greatest(0, current_balance - 0.1 * original_balance) ELSE 0 END
    AS guaranteed_value,
  fad AS first_arrears_date, lid AS last_info_date,
  CAST((year(lid) - year(fad)) * 12 + month(lid) - month(fad) + 1 AS INTEGER) AS arrears_counter,
  CAST(year(date_of_loan_maturity) - year(pool_cut_off_date) AS INTEGER) AS remaining_term
FROM (SELECT *,
        CASE WHEN coalesce(arrears_balance, 0) <> 0
             THEN last_day(CAST(date_last_current + INTERVAL 15 DAY AS DATE)) END AS fad,
        coalesce(date_last_in_arrears, CASE WHEN date_last_current IS NOT NULL THEN pool_cut_off_date END) AS lid
      FROM act)
""", tape=BOOK_A_TAPE_SQL, act=_ACT)

_LABEL_LISTS = " ".join(f"WHEN '{k}' THEN {v}" for k, v in ENERGY_LABELS.items())
_ERA = ("CASE WHEN construction_year IS NULL THEN 0 "
        + " ".join(f"WHEN construction_year <= {y} THEN {i}" for i, y in enumerate(ERA_LAST_YEARS))
        + f" ELSE {len(ERA_LAST_YEARS)} END")

# Energy label per active part from property class and construction era.
ENERGY_LABEL_FROM_PROPERTY_SQL = with_ctes(f"""
SELECT loan_identifier, cls AS property_class, (CASE cls {_LABEL_LISTS} END)[era + 1] AS energy_label
FROM (SELECT loan_identifier,
        CASE WHEN property_type IN (1, 3, 5, 6, 7) THEN 'house' WHEN property_type = 2 THEN 'apartment'
             WHEN property_type = 4 THEN 'terraced' ELSE 'other' END AS cls,
        {_ERA} AS era
      FROM act)
""", tape=BOOK_A_TAPE_SQL, act=_ACT)

# Borrower totals at the latest cut-off.
BORROWER_TOTALS_SQL = with_ctes("""
SELECT borrower_identifier, count(*) AS parts, sum(original_balance) AS original_total,
  sum(net_balance) AS current_total, sum(current_valuation_amount) AS valuation_total,
  sum(CASE WHEN loan_term <= 24 THEN net_balance END) AS bridge_total,
  CASE WHEN sum(net_balance) = 0 THEN NULL
       ELSE CAST(round(CAST(100 * max(arrears_balance) / sum(net_balance) AS DECIMAL(38,10)), 1) AS DOUBLE) END
    AS arrears_ratio
FROM act GROUP BY borrower_identifier
""", tape=BOOK_A_TAPE_SQL, act=_ACT)

# Standardised RWA per active part.
RISK_WEIGHTED_ASSETS_SQL = with_ctes("""
SELECT loan_identifier, net_balance,
  CASE WHEN type_of_guarantee_provider = 7 THEN 0.075 * net_balance
       ELSE 0.35 * net_balance + 0.4 * CASE WHEN current_valuation_amount IS NULL THEN 0
                                            ELSE greatest(0, net_balance - 0.8 * current_valuation_amount) END
  END AS rwa
FROM act
""", tape=BOOK_A_TAPE_SQL, act=_ACT)

# Exposure in thousands by report risk class.
EXPOSURE_BY_RISK_CLASS_SQL = with_ctes("""
SELECT risk_class, count(*) AS parts,
  CAST(round(CAST(sum(net_balance) / 1000 AS DECIMAL(38,10)), 2) AS DOUBLE) AS exposure_k,
  CAST(round(CAST(sum(CASE WHEN loan_term <= 24 THEN net_balance END) / 1000 AS DECIMAL(38,10)), 2) AS DOUBLE)
    AS bridge_k,
  CAST(round(CAST(sum(deposit) / 1000 AS DECIMAL(38,10)), 2) AS DOUBLE) AS off_balance_k
FROM (SELECT *, CASE WHEN type_of_guarantee_provider = 7 THEN 0 WHEN current_loan_to_value IS NULL THEN 6
                     WHEN current_loan_to_value < 60 THEN 1 WHEN current_loan_to_value < 70 THEN 2
                     WHEN current_loan_to_value < 80 THEN 3 WHEN current_loan_to_value < 90 THEN 4
                     WHEN current_loan_to_value < 100 THEN 5 ELSE 6 END AS risk_class FROM act)
GROUP BY risk_class
""", tape=BOOK_A_TAPE_SQL, act=_ACT)

# Parts originated in the twelve months up to the latest cut-off.
NEW_LOANS_SQL = with_ctes("""
SELECT loan_identifier, borrower_identifier, loan_origination_date, original_balance AS commitment, current_balance
FROM tape
WHERE pool_cut_off_date = (SELECT max(pool_cut_off_date) FROM tape)
  AND loan_origination_date >= (SELECT last_day(max(pool_cut_off_date) - INTERVAL 12 MONTH) + INTERVAL 1 DAY
                                FROM tape)
""", tape=BOOK_A_TAPE_SQL)

# Volume per quarter-end cut-off of the delivered history.
VOLUME_DEVELOPMENT_SQL = with_ctes(f"""
SELECT pool_cut_off_date, count(*) AS parts, count(DISTINCT borrower_identifier) AS borrowers,
  {round_sql('sum(current_balance - coalesce(retained_amount, 0)) / 1000', 2)} AS exposure_k,
  {round_sql('sum(CASE WHEN loan_term <= 24 THEN current_balance - coalesce(retained_amount, 0) END) / 1000', 2)}
    AS bridge_k,
  {round_sql('sum(coalesce(retained_amount, 0)) / 1000', 2)} AS off_balance_k
FROM tape
WHERE account_status IS NOT NULL AND account_status <> 4 AND current_balance <> 0
GROUP BY pool_cut_off_date
""", tape=BOOK_A_TAPE_SQL)

# Exposure-weighted and maximum loan-to-income at the latest cut-off.
LOAN_TO_INCOME_SQL = with_ctes("""
SELECT (SELECT sum(a.net_balance * b.lti) / sum(CASE WHEN b.lti IS NOT NULL THEN a.net_balance END)
        FROM act a JOIN b USING (borrower_identifier)) AS weighted_lti,
       (SELECT max(lti) FROM b) AS max_lti, (SELECT count(lti) FROM b) AS borrowers
""", tape=BOOK_A_TAPE_SQL, act=_ACT, b="""
SELECT borrower_identifier,
       CASE WHEN max(primary_income + coalesce(secondary_income, 0)) <> 0
            THEN sum(net_balance) / max(primary_income + coalesce(secondary_income, 0)) END AS lti
FROM act GROUP BY borrower_identifier""")

_AFFORD_CTES = dict(tape=BOOK_A_TAPE_SQL, act=_ACT, f="""
SELECT *, coalesce(loan_term <= 24, false) AS is_bridge, deposit AS u, current_interest_rate / 1200 AS i,
       primary_income + coalesce(secondary_income, 0) AS total_income,
       (current_balance - deposit - deposit) * current_interest_rate / 1200 AS next_interest
FROM act""", h="""
SELECT *, CASE WHEN payment_due - next_interest IS NOT NULL THEN greatest(0, payment_due - next_interest) END AS paydown
FROM f""", k=f"""
SELECT *, (net_balance - u + paydown) * i AS prev_interest,
       CASE WHEN is_bridge THEN 0 ELSE {round_sql('original_balance / nullif(loan_term, 0)', 2)} END AS redemption
FROM h""", af="""
SELECT k.*, CASE WHEN is_bridge THEN 0 ELSE sr + sp END AS debt_service,
  CASE WHEN is_bridge OR net_balance = 0 THEN 0
       ELSE 100 * (CASE WHEN is_bridge THEN 0 ELSE sr + sp END) / nullif(total_income / 12, 0) END AS dti
FROM k JOIN (SELECT borrower_identifier, sum(redemption) AS sr, sum(prev_interest) AS sp FROM k GROUP BY 1) b
  USING (borrower_identifier)""")

# Debt service and DTI per active part at the latest cut-off.
AFFORDABILITY_SQL = with_ctes("""
SELECT loan_identifier, next_interest, paydown, prev_interest, redemption, debt_service, dti FROM af
""", **_AFFORD_CTES)


def _band_sql(expr: str, edges, labels, null_label="NULL") -> str:
    def lit(x):
        return f"'{x}'" if isinstance(x, str) else str(x)
    parts = [f"WHEN ({expr}) IS NULL THEN {null_label}"]
    parts += [f"WHEN ({expr}) < {e} THEN {lit(lab)}" for e, lab in zip(edges, labels[:-1])]
    return "CASE " + " ".join(parts) + f" ELSE {lit(labels[-1])} END"


_TERM_YEARS = ("((year(CAST(try_strptime(interest_revision_date_1 || '-01', '%Y-%m-%d') AS DATE)) "
               "- year(pool_cut_off_date)) * 12 + month(CAST(try_strptime(interest_revision_date_1 || '-01', "
               "'%Y-%m-%d') AS DATE)) - month(pool_cut_off_date)) / 12")
_REMAINING = "(year(date_of_loan_maturity) - year(pool_cut_off_date))"

# The eight foreclosure-frequency class columns per active part at the latest cut-off.
RISK_BANDS_SQL = with_ctes(f"""
SELECT loan_identifier,
  {_band_sql('current_loan_to_value', LTV_CLASS_EDGES, [1, 2, 3, 4])} AS ltv_class,
  {_band_sql(_TERM_YEARS, TERM_CLASS_EDGES, [1, 2, 3, 4, 5])} AS term_class,
  CASE WHEN loan_term IS NULL THEN NULL WHEN is_bridge THEN 0 WHEN dti IS NULL THEN 5
       ELSE {_band_sql('dti', DTI_CLASS_EDGES, [1, 2, 3, 4, 5])} END AS dti_class,
  {_band_sql('original_loan_to_value', LTV_RANGE_EDGES, range_labels(LTV_RANGE_EDGES))} AS oltv_class,
  {_band_sql('current_loan_to_value', LTV_RANGE_EDGES, range_labels(LTV_RANGE_EDGES))} AS cltv_class,
  {_band_sql(_REMAINING, REMAINING_TERM_EDGES, range_labels(REMAINING_TERM_EDGES))} AS remaining_term_class,
  {_band_sql('original_loan_to_value', LTV_TERM_EDGES, range_labels(LTV_TERM_EDGES))} AS oltv_term_class,
  {_band_sql('current_loan_to_value', LTV_TERM_EDGES, range_labels(LTV_TERM_EDGES))} AS cltv_term_class
FROM af
""", **_AFFORD_CTES)

# History of loans with a defaulted part and of borrowers with a part in arrears at the latest cut-off.
LOAN_HISTORY_SQL = with_ctes("""
SELECT pool_cut_off_date, loan_identifier, borrower_identifier, account_status, current_balance, arrears_balance,
       number_months_in_arrears
FROM tape t
WHERE EXISTS (SELECT 1 FROM p WHERE starts_with(t.loan_identifier, p.prefix))
   OR borrower_identifier IN (SELECT borrower_identifier FROM w)
""", tape=BOOK_A_TAPE_SQL,
    latest="SELECT * FROM tape WHERE pool_cut_off_date = (SELECT max(pool_cut_off_date) FROM tape)",
    p="SELECT DISTINCT split_part(loan_identifier, '-', 1) AS prefix FROM latest WHERE account_status = 3",
    w="SELECT DISTINCT borrower_identifier FROM latest WHERE account_status = 2")
