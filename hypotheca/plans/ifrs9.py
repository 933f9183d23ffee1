"""IFRS 9 staging and expected credit loss for book B.

All functions work on many cut-offs at once, keyed by ``cut_off``: a history
run is one plan, not a loop of monthly plans. As-of lookups (forbearance,
insurance evidence) sort records and register together per key and carry the
latest register row forward.

The probability of default used for staging here is a stand-in derived from
the delivered records (months in arrears and default status), with fixed
scenario LGDs; ``risk.py`` holds the full foreclosure-frequency model.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hypotheca.operators.relational import as_of, greatest_per_key
from hypotheca.plans import tapes
from hypotheca.plans.params import as_date, latest_value, month_end
from hypotheca.functions.parsing import esma_number, iso_date
from hypotheca.functions.rounding import round_half_away
from hypotheca.plans.sqltext import BOOK_B_RECORDS_SQL, esma_num, with_ctes
from hypotheca.session import new_work_dir
from hypotheca.sources.sinks import store_version
from hypotheca.sources.tables import Tables

# Master rating scale: upper PD bound (percent, inclusive) of classes 2-17;
# class 1 is below 0.01; class 18 is default.
MASTER_SCALE_BOUNDS = [0.04, 0.09, 0.15, 0.23, 0.38, 0.73, 1.42, 2.25, 3.21, 4.29, 5.61, 11.18, 27.89, 46.00,
                       60.86, 99.99]
# PD (percent) of rating classes 1-18.
MASTER_SCALE_PD = [0, 0.03, 0.07, 0.13, 0.19, 0.30, 0.49, 1.10, 1.85, 2.75, 3.75, 4.91, 6.43, 19.45, 40, 52.92, 70,
                   100]
HIGH_RATING_CLASSES = [15, 16, 17]

# Scenario LGDs (percent) and weights of the stand-in model.
STANDIN_LGD = {"down": 25.0, "neutral": 20.0, "up": 15.0}
SCENARIO_WEIGHTS = {"down": 0.0225, "neutral": 0.955, "up": 0.0225}
HORIZON_MONTHS = 36

REASON_PD = "PD 1 or account arrear"
REASON_FORB_NPE = "Forbearance - Non-performing"
REASON_FORB_PE = "Forbearance - Performing"
REASON_INSURANCE = "Insurance not provided"
REASON_ARREARS = "PD change 200% (Arrears >= 2 months)"
REASON_METHOD = "PD change 200% (Methodological change)"
REASON_LIFETIME = "Lifetime PD 3 times initial"
REASON_RATING = "High Rating class"
REASON_STAGE1 = "Stage 1"


def weighted_standin_lgd() -> float:
    return sum(STANDIN_LGD[s] * SCENARIO_WEIGHTS[s] for s in STANDIN_LGD)


def standin_pd(status: Column, months_in_arrears: Column) -> Column:
    """100 in default status, else 0.15% doubled per month in arrears, capped at 99.99."""
    m = F.coalesce(months_in_arrears, F.lit(0.0))
    return F.when(status == "DFLT", F.lit(100.0)).otherwise(
        F.least(F.lit(99.99), F.round(0.15 * F.pow(F.lit(2.0), m), 4)))


def rating_class(pd: Column, defaulted: Column) -> Column:
    expr = F.when(pd.isNull(), F.lit(None).cast("int")).when(pd < 0.01, F.lit(1))
    for k, bound in enumerate(MASTER_SCALE_BOUNDS, start=2):
        expr = expr.when(pd <= bound, F.lit(k))
    return expr.when(F.coalesce(defaulted, F.lit(False)) | (pd == 100), F.lit(18)).cast("int")


def scale_pd(cls: Column) -> Column:
    return F.element_at(F.array(*[F.lit(float(x)) for x in MASTER_SCALE_PD]), cls)


def lifetime_pd(p: Column, years: Column) -> Column:
    """``100*(1 - (1 - p/100)^years)``; 0 when p is 0."""
    return F.when(p == 0, F.lit(0.0)).otherwise(100 * (1 - F.pow(1 - p / 100, years)))


STAGING_COLUMNS = ["borrower_identifier", "account_status", "payment_type", "number_months_in_arrears", "arrears_balance",
                   "current_balance", "deposit_amount", "current_interest_rate", "date_of_loan_maturity"]


def staging_records(esma_loans: DataFrame) -> DataFrame:
    """Book B records with the numeric fields staging reads and the stand-in PD."""
    r = tapes.book_b_records(esma_loans, STAGING_COLUMNS)
    m = esma_number("number_months_in_arrears")
    return r.select(
        "loan_identifier", "borrower_identifier", "cut_off", "pool", "account_status", "payment_type",
        m.alias("mpd"), esma_number("arrears_balance").alias("arrears"),
        esma_number("current_balance").alias("current_balance"),
        esma_number("deposit_amount").alias("deposit_amount"),
        esma_number("current_interest_rate").alias("rate"),
        iso_date("date_of_loan_maturity").alias("maturity"),
        standin_pd(F.col("account_status"), m).alias("pd"))


def initial_recognition(records: DataFrame) -> DataFrame:
    """First month of each part in the data and its PD then."""
    first = records.groupBy("loan_identifier").agg(F.min(F.struct("cut_off", "pd")).alias("f"))
    return first.select("loan_identifier", F.col("f.cut_off").alias("first_cut_off"),
                        F.col("f.pd").alias("initial_pd"))


def backfill_rate(esma_loans: DataFrame) -> DataFrame:
    """A NULL rate takes the part's rate of its earliest record with a rate."""
    r = tapes.book_b_records(esma_loans, ["current_interest_rate"]).select(
        "loan_identifier", "cut_off", esma_number("current_interest_rate").alias("rate"))
    earliest = (r.where(F.col("rate").isNotNull()).groupBy("loan_identifier")
                .agg(F.min(F.struct("cut_off", "rate"))["rate"].alias("_first_rate")))
    return (r.join(earliest, "loan_identifier", "left")
            .select("loan_identifier", "cut_off", "rate",
                    F.coalesce(F.col("rate"), F.col("_first_rate")).alias("rate_filled")))


def master_scale(records: DataFrame) -> DataFrame:
    cls = rating_class(F.col("pd"), F.col("account_status") == "DFLT")
    return records.select("loan_identifier", "cut_off", "pd", cls.alias("rating_class")).withColumn(
        "scale_pd", scale_pd(F.col("rating_class")))


def _staging_terms(records: DataFrame) -> DataFrame:
    init = initial_recognition(records)
    cls = rating_class(F.col("pd"), F.col("account_status") == "DFLT")
    init_cls = rating_class(F.col("initial_pd"), F.lit(False))
    r = records.join(init, "loan_identifier", "left").withColumns({
        "rating_class": cls, "p0": scale_pd(init_cls),
        "years": (F.year("maturity") - F.year("cut_off")).cast("double")})
    return r.withColumn("p", scale_pd(F.col("rating_class")))


def _part_stage_original() -> Column:
    p, p0 = F.col("p"), F.col("p0")
    arrears_rule = (F.col("mpd") >= 2) & (p < 100) & (F.col("arrears") > 0)
    lifetime_rule = lifetime_pd(p, F.col("years")) > 3 * lifetime_pd(p0, F.col("years"))
    return (F.when(p == 100, F.lit(3)).when(arrears_rule, F.lit(2)).when(lifetime_rule, F.lit(2))
            .when(F.col("rating_class").isin(HIGH_RATING_CLASSES), F.lit(2)).otherwise(F.lit(1)))


def ifrs9_stage(records: DataFrame) -> DataFrame:
    """Original rules: part stage, then the borrower's worst stage on every part."""
    s = _staging_terms(records).withColumn("part_stage", _part_stage_original())
    worst = s.groupBy("cut_off", "borrower_identifier").agg(F.max("part_stage").alias("stage"))
    return s.join(worst, ["cut_off", "borrower_identifier"], "left")


def insurance_register(sheets: DataFrame) -> DataFrame:
    """Clean the monthly insurance-evidence sheets into (month, person, flag).

    Sheet names read as an English month and a two-digit year ('April 26');
    other names give a NULL month. Person numbers lose one trailing '.0' and
    every '.'; a blank, missing or 'nan' flag means not provided ('No').
    """
    as_of = F.last_day(F.try_to_date(F.trim(F.col("sheet_name")), "MMMM yy"))
    person = F.regexp_replace(F.regexp_replace(F.trim(F.col("nr_pers")), r"\.0$", ""), r"\.", "")
    p = F.trim(F.col("provided"))
    provided = F.when(p.isNull() | (p == "") | (F.lower(p) == "nan"), F.lit("No")).otherwise(p)
    return sheets.select(as_of.alias("as_of_date"), person.alias("borrower_identifier"),
                         provided.alias("provided")).distinct()


def forbearance_as_of(register: DataFrame, date) -> DataFrame:
    """Per part, the latest forbearance record on or before ``date``."""
    return greatest_per_key(register.where(F.col("pool_cut_off_date") <= F.lit(as_date(date))), ["loan_identifier"],
                            [F.col("pool_cut_off_date"), F.col("etl_updated"), F.col("forbearance_date")])


def insurance_as_of(register: DataFrame, records: DataFrame, months_back: int) -> DataFrame:
    """Per cut-off and borrower of ``records``, the evidence flag of the latest month on
    or before the month-end ``months_back`` months before the cut-off."""
    points = records.select("cut_off", "borrower_identifier").distinct().withColumn(
        "_limit", F.last_day(F.add_months("cut_off", -months_back)))
    return as_of(points, register, "borrower_identifier", "_limit", "as_of_date", ["provided"]).select(
        "cut_off", "borrower_identifier", F.col("event.provided").alias("provided"))


def ifrs9_stage_with_reason(records: DataFrame, forbearance: DataFrame, insurance: DataFrame) -> DataFrame:
    """Later rules with forbearance and insurance evidence, and a reason.

    ``forbearance`` is the raw register, ``insurance`` the cleaned register. Records that
    lack months in between bring the arrears of the month before as ``arrears_lag_1``.
    """
    s = _staging_terms(records)
    if "arrears_lag_1" not in s.columns:
        s = s.withColumn("arrears_lag_1", F.lag("arrears").over(Window.partitionBy("loan_identifier").orderBy("cut_off")))
    s = as_of(s, forbearance, "loan_identifier", "cut_off", "pool_cut_off_date", [
        "etl_updated", "forbearance_date", "borrower_identifier", "eligibility_reason", "forbearance_flag", "forborne_exposure"])
    s = s.withColumn("forbearance_flag", F.col("event.forbearance_flag")).drop("event").join(
        insurance_as_of(insurance, records, 1), ["cut_off", "borrower_identifier"], "left")
    p, fl = F.col("p"), F.col("forbearance_flag")
    arrears_rule = (F.col("mpd") >= 2) & (p < 100) & (F.col("arrears") > 0)
    reported = (F.col("arrears") > 0) & (F.col("arrears_lag_1") > 0)
    lifetime_rule = lifetime_pd(p, F.col("years")) > 3 * lifetime_pd(F.col("p0"), F.col("years"))
    rules = [
        ((p == 100) | (F.col("account_status") == "DFLT"), 3, REASON_PD),
        (fl == "Default", 3, REASON_FORB_NPE),
        (fl.isin("Performing", "Probation"), 2, REASON_FORB_PE),
        (F.col("provided").isNotNull() & (F.col("provided") != "Yes"), 2, REASON_INSURANCE),
        (arrears_rule & reported, 2, REASON_ARREARS),
        (arrears_rule, 2, REASON_METHOD),
        (lifetime_rule, 2, REASON_LIFETIME),
        (F.col("rating_class").isin(HIGH_RATING_CLASSES), 2, REASON_RATING),
    ]
    stage, reason = None, None
    for cond, st, rs in rules:
        stage = F.when(cond, F.lit(st)) if stage is None else stage.when(cond, F.lit(st))
        reason = F.when(cond, F.lit(rs)) if reason is None else reason.when(cond, F.lit(rs))
    s = s.withColumns({"part_stage": stage.otherwise(F.lit(1)), "part_reason": reason.otherwise(F.lit(REASON_STAGE1))})
    # The borrower's worst stage, and the first reason (alphabetically) at that stage.
    worst = (s.groupBy("cut_off", "borrower_identifier")
             .agg(F.min(F.struct((-F.col("part_stage")).alias("ns"), F.col("part_reason").alias("r"))).alias("_m"))
             .select("cut_off", "borrower_identifier", (-F.col("_m.ns")).alias("stage"),
                     F.col("_m.r").alias("reason")))
    out = s.join(worst, ["cut_off", "borrower_identifier"], "left")
    return out.withColumn("pd", F.when(F.col("stage") == 3, F.lit(100.0)).otherwise(F.col("p")))


def exposure_at_default() -> Column:
    """On-balance EAD: the balance net of the undrawn deposit (NULL deposit as 0)."""
    return F.col("current_balance") - F.coalesce(F.col("deposit_amount"), F.lit(0.0))


def _lgd_fraction(df: DataFrame) -> Column:
    """The scenario-weighted LGD as a fraction: the model's ``lgd_w`` column
    (percent) when present, else the stand-in weighted LGD."""
    if "lgd_w" in df.columns:
        return F.col("lgd_w") / 100
    return F.lit(weighted_standin_lgd() / 100)


def point_ecl_column(lgd: Column) -> Column:
    return (F.when(F.col("stage") == 1, round_half_away(F.col("pd") / 100 * lgd * F.col("ead"), 2))
            .when(F.col("stage") == 3, round_half_away(lgd * F.col("ead"), 2)))


def point_ecl(staged: DataFrame) -> DataFrame:
    """Twelve-month ECL in stage 1 (PD x LGD x EAD), loss in stage 3 (LGD x EAD)."""
    lgd = _lgd_fraction(staged)
    s = staged.where(F.col("stage").isin(1, 3)).withColumn("ead", exposure_at_default())
    return s.withColumn("ecl", point_ecl_column(lgd))


def exposure_profile(k: Column, ead: Column, rate: Column, years: Column, payment_type: Column) -> Column:
    """Exposure ``k`` months ahead: annuity, linear or bullet; other types NULL."""
    g = 1 + rate / 1200
    linear = F.when(years.isNull() | ead.isNull(), F.lit(None).cast("double")).when(years <= 0, F.lit(0.0)).otherwise(
        round_half_away(F.greatest(ead - k * ead / years, F.lit(0.0)), 2))
    annuity = (F.when(rate == 0, linear)
               .when(years <= 0, F.when(k == 0, ead).otherwise(F.lit(0.0)))
               .when(k == 0, ead)
               .otherwise(round_half_away(ead * F.try_divide(F.pow(g, years)
                                                             - F.pow(g, F.least(k.cast("double"), years)),
                                                             F.pow(g, years) - 1), 2)))
    bullet = F.when(k <= years, ead).otherwise(F.lit(0.0))
    return (F.when(payment_type == "FRXX", annuity).when(payment_type == "FIXE", linear)
            .when(payment_type == "BLLT", bullet))


def lifetime_ecl_column(lgd: Column, horizon: int = HORIZON_MONTHS) -> Column:
    """Discounted lifetime ECL as a per-row fold over the horizon (no row
    expansion, no shuffle). NULL terms are skipped; all NULL gives NULL."""
    p, r, n = F.col("pd") / 100, F.col("rate"), F.col("years")

    def term(k):
        kd = k.cast("double")
        marginal = F.pow(1 - p, kd) - F.pow(1 - p, kd + 1)
        return marginal * lgd * exposure_profile(k, F.col("ead"), r, n, F.col("payment_type")) \
            * F.pow(1 + r / 100, -kd)

    total = F.aggregate(F.sequence(F.lit(0), F.lit(horizon)), F.lit(None).cast("double"),
                        lambda acc, k: F.when(term(k).isNull(), acc).otherwise(F.coalesce(acc, F.lit(0.0)) + term(k)))
    return round_half_away(total, 2)


def lifetime_ecl(staged: DataFrame, horizon: int = HORIZON_MONTHS) -> DataFrame:
    """Discounted lifetime ECL of stage 2 parts."""
    lgd = _lgd_fraction(staged)
    s = staged.where(F.col("stage") == 2).withColumn("ead", exposure_at_default())
    return s.withColumn("ecl", lifetime_ecl_column(lgd, horizon))


def ecl_column(lgd: Column) -> Column:
    """Lifetime ECL in stage 2, point ECL in stages 1 and 3."""
    return F.when(F.col("stage") == 2, lifetime_ecl_column(lgd)).otherwise(point_ecl_column(lgd))


def ecl_per_part(staged: DataFrame) -> DataFrame:
    """ECL per part and cut-off in one pass over the staged rows: point ECL in
    stages 1 and 3, lifetime ECL in stage 2."""
    lgd = _lgd_fraction(staged)
    s = staged.withColumn("ead", exposure_at_default())
    return s.withColumn("ecl", ecl_column(lgd)).select("cut_off", "loan_identifier", "borrower_identifier", "stage", "reason",
                                           "pd", "ead", "ecl")


# ---------------------------------------------------------------- reports on ECL

def ecl_by_stage(ecl: DataFrame) -> DataFrame:
    return ecl.groupBy("stage", "reason").agg(
        F.count(F.lit(1)).alias("parts"), round_half_away(F.sum("ead") / 1e6, 2).alias("ead_m"),
        round_half_away(F.sum("ecl") / 1000, 2).alias("ecl_k"))


def stage_group_summary(ecl: DataFrame) -> DataFrame:
    """Stages 1 and 2 together, stage 3, and the total: always three rows."""
    groups = F.array(F.when(F.col("stage").isin(1, 2), F.lit("1&2")).when(F.col("stage") == 3, F.lit("3")),
                     F.lit("total"))
    labelled = ecl.select(F.explode(groups).alias("stage_group"), "ead", "ecl").where(
        F.col("stage_group").isNotNull())
    agg = labelled.groupBy("stage_group").agg(
        F.count(F.lit(1)).alias("parts"), round_half_away(F.sum("ead") / 1e6, 2).alias("ead_m"),
        round_half_away(F.sum("ecl") / 1e6, 2).alias("ecl_m"))
    all_groups = ecl.sparkSession.createDataFrame([("1&2",), ("3",), ("total",)], "stage_group string")
    return all_groups.join(F.broadcast(agg), "stage_group", "left").select(
        "stage_group", F.coalesce(F.col("parts"), F.lit(0)).cast("bigint").alias("parts"), "ead_m", "ecl_m")


def coverage_ratio(ecl: DataFrame) -> DataFrame:
    g = ecl.groupBy("cut_off").agg(F.sum("ead").alias("ead"), F.sum("ecl").alias("ecl"))
    return g.withColumn("coverage", F.when(F.col("ead") != 0, F.try_divide(100 * F.col("ecl"), F.col("ead"))))


def ecl_movement(ecl: DataFrame, start, end, write_offs: float = 0.0) -> DataFrame:
    """Provision roll-forward per part between two cut-offs, in one aggregation."""
    a, e = F.lit(as_date(start)), F.lit(as_date(end))
    v = F.coalesce(F.col("ecl"), F.lit(0.0))
    per = (ecl.where(F.col("cut_off").between(a, e)).groupBy("loan_identifier").agg(
        F.max(F.when(F.col("cut_off") == a, v)).alias("_s"), F.max(F.when(F.col("cut_off") == e, v)).alias("_e"),
        F.max(v).alias("_m"), F.max(F.col("cut_off") == a).alias("_at_a"), F.max(F.col("cut_off") == e).alias("_at_e")))
    per = per.where(F.col("_at_a") | F.col("_at_e"))
    s, en, m, w = (F.coalesce(F.col("_s"), F.lit(0.0)), F.coalesce(F.col("_e"), F.lit(0.0)),
                   F.coalesce(F.col("_m"), F.lit(0.0)), F.lit(float(write_offs)))
    add = F.greatest(F.lit(0.0), en - s)
    rel = F.greatest(s - en - w, F.lit(0.0))
    use = F.least(w, s)
    return per.select(
        "loan_identifier", s.alias("opening"), en.alias("closing"), m.alias("peak"), add.alias("addition"),
        rel.alias("release"), use.alias("usage"), (en - s).alias("change"),
        F.greatest(F.lit(0.0), m - s).alias("peak_addition"), F.greatest(m - en - w, F.lit(0.0)).alias("peak_release"),
        F.least(w, m).alias("direct_write_off"), F.greatest(w - s, F.lit(0.0)).alias("uncovered"),
        (en - s - add + rel + use).alias("check_value"))


def ecl_vs_peak(ecl: DataFrame, start, end) -> DataFrame:
    a, e = F.lit(as_date(start)), F.lit(as_date(end))
    rng = ecl.where(F.col("cut_off").between(a, e))
    peaks = rng.groupBy("loan_identifier").agg(F.max("ecl").alias("_peak"))
    return (rng.join(peaks, "loan_identifier", "left").groupBy("cut_off")
            .agg(F.sum("ecl").alias("total_ecl"), F.sum("_peak").alias("peak_sum")))


def uninsured_stage_impact(staged_original: DataFrame, insurance: DataFrame) -> DataFrame:
    flagged = insurance_as_of(insurance, staged_original, 0).where(F.col("provided") != "Yes")
    s = staged_original.join(flagged.select("cut_off", "borrower_identifier"),
                             ["cut_off", "borrower_identifier"], "left_semi")
    return s.select("loan_identifier", "borrower_identifier", F.col("stage").alias("old_stage"),
                    F.when(F.col("stage") == 1, F.lit(2)).otherwise(F.col("stage")).alias("new_stage"))


def stage_changes(staged_original: DataFrame, staged_new: DataFrame) -> DataFrame:
    old = staged_original.select("cut_off", "loan_identifier", F.col("stage").alias("old_stage"))
    new = staged_new.select("cut_off", "loan_identifier", F.col("stage").alias("new_stage"), "reason",
                            exposure_at_default().alias("ead"))
    j = old.join(new, ["cut_off", "loan_identifier"], "inner")
    return j.where(~F.col("old_stage").eqNullSafe(F.col("new_stage"))).select(
        "loan_identifier", "old_stage", "new_stage", "reason", "ead")


# ---------------------------------------------------------------- jobs

def _records(spark, data_dir):
    return staging_records(Tables(spark, data_dir).esma_loans_raw)


def _latest(spark, data_dir):
    return tapes.latest_book_b_cut_off(Tables(spark, data_dir).esma_loans_raw)


def _at(df, d):
    return df.where(F.col("cut_off") == F.lit(as_date(d)))


def staged_with_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Later-rule staging of every book B part and cut-off."""
    t = Tables(spark, data_dir)
    recs = staging_records(t.esma_loans_raw)
    return ifrs9_stage_with_reason(recs, t.forbearance_register, insurance_register(t.insurance_sheets))


def initial_recognition_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return initial_recognition(_records(spark, data_dir))


def backfill_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return backfill_rate(Tables(spark, data_dir).esma_loans_raw)


def master_scale_job(spark: SparkSession, data_dir: str, cut_off=None) -> DataFrame:
    """Master-scale class of each part's stand-in PD at a cut-off (default: latest)."""
    recs = _records(spark, data_dir)
    d = cut_off or _latest(spark, data_dir)
    return master_scale(_at(recs, d)).select("loan_identifier", "pd", "rating_class", "scale_pd")


def ifrs9_stage_job(spark: SparkSession, data_dir: str, cut_off=None) -> DataFrame:
    recs = _records(spark, data_dir)
    d = cut_off or _latest(spark, data_dir)
    return _at(ifrs9_stage(recs), d).select("loan_identifier", "borrower_identifier", "part_stage", "stage")


def ifrs9_stage_with_reason_job(spark: SparkSession, data_dir: str, cut_off=None) -> DataFrame:
    s = staged_with_reason(spark, data_dir)
    d = cut_off or _latest(spark, data_dir)
    return _at(s, d).select("loan_identifier", "borrower_identifier", "stage", "reason", "pd")


def point_ecl_job(spark: SparkSession, data_dir: str, cut_off=None) -> DataFrame:
    s = staged_with_reason(spark, data_dir)
    d = cut_off or _latest(spark, data_dir)
    return point_ecl(_at(s, d)).select("loan_identifier", "stage", "ead", "ecl")


def lifetime_ecl_job(spark: SparkSession, data_dir: str, cut_off=None) -> DataFrame:
    s = staged_with_reason(spark, data_dir)
    d = cut_off or _latest(spark, data_dir)
    return lifetime_ecl(_at(s, d)).select("loan_identifier", "ead", "ecl")


def ecl_by_stage_job(spark: SparkSession, data_dir: str, cut_off=None) -> DataFrame:
    s = staged_with_reason(spark, data_dir)
    d = cut_off or _latest(spark, data_dir)
    return ecl_by_stage(ecl_per_part(_at(s, d)))


def stage_group_summary_job(spark: SparkSession, data_dir: str, cut_off=None) -> DataFrame:
    s = staged_with_reason(spark, data_dir)
    d = cut_off or _latest(spark, data_dir)
    return stage_group_summary(ecl_per_part(_at(s, d)))


def coverage_ratio_job(spark: SparkSession, data_dir: str, cut_offs=None) -> DataFrame:
    """Coverage per cut-off of the delivered history (or the given set)."""
    s = staged_with_reason(spark, data_dir)
    if cut_offs is not None:
        s = s.where(F.col("cut_off").isin([as_date(x) for x in cut_offs]))
    return coverage_ratio(ecl_per_part(s)).select("cut_off", "ead", "ecl", "coverage")


def _quarter(spark, data_dir, start, end):
    e = as_date(end) if end else _latest(spark, data_dir)
    a = as_date(start) if start else month_end(e, -3)
    return a, e


def ecl_movement_job(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Roll-forward over the last quarter (or between the given cut-offs)."""
    s = staged_with_reason(spark, data_dir)
    a, e = _quarter(spark, data_dir, start, end)
    rng = s.where(F.col("cut_off").between(F.lit(a), F.lit(e)))
    return ecl_movement(ecl_per_part(rng), a, e)


def ecl_vs_peak_job(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    s = staged_with_reason(spark, data_dir)
    a, e = _quarter(spark, data_dir, start, end)
    rng = s.where(F.col("cut_off").between(F.lit(a), F.lit(e)))
    return ecl_vs_peak(ecl_per_part(rng), a, e)


def insurance_register_load_job(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Replace the whole register stored at ``path`` (default: a new one)."""
    register = insurance_register(Tables(spark, data_dir).insurance_sheets)
    return store_version(register, path or new_work_dir(spark, "insurance_register"))


def forbearance_as_of_job(spark: SparkSession, data_dir: str, date=None) -> DataFrame:
    """Latest forbearance record per part as of a date (default: the latest register date)."""
    reg = Tables(spark, data_dir).forbearance_register
    d = as_date(date) if date else latest_value(reg, "pool_cut_off_date")
    return forbearance_as_of(reg, d).select(
        "loan_identifier", "borrower_identifier", "pool_cut_off_date", "eligibility_reason", "forbearance_date",
        "forbearance_flag", "forborne_exposure")


def uninsured_stage_impact_job(spark: SparkSession, data_dir: str, cut_off=None) -> DataFrame:
    t = Tables(spark, data_dir)
    recs = staging_records(t.esma_loans_raw)
    d = cut_off or _latest(spark, data_dir)
    return uninsured_stage_impact(_at(ifrs9_stage(recs), d), insurance_register(t.insurance_sheets))


def stage_changes_job(spark: SparkSession, data_dir: str, cut_off=None) -> DataFrame:
    t = Tables(spark, data_dir)
    recs = staging_records(t.esma_loans_raw)
    d = cut_off or _latest(spark, data_dir)
    new = ifrs9_stage_with_reason(recs, t.forbearance_register, insurance_register(t.insurance_sheets))
    return stage_changes(_at(ifrs9_stage(recs), d), _at(new, d))


# ---------------------------------------------------------------- reference SQL


_STANDIN_PD_SQL = (f"CASE WHEN account_status = 'DFLT' THEN 100.0 ELSE "
                   f"least(99.99, round(CAST(0.15 * pow(2, coalesce({esma_num('number_months_in_arrears')}, 0)) "
                   f"AS DECIMAL(38,10)), 4)) END")
_CLASS_SQL = ("CASE WHEN pd IS NULL THEN NULL WHEN pd < 0.01 THEN 1 "
              + " ".join(f"WHEN pd <= {b} THEN {k}" for k, b in enumerate(MASTER_SCALE_BOUNDS, start=2))
              + " WHEN account_status = 'DFLT' OR pd = 100 THEN 18 END")
_SCALE_LIST = "[" + ", ".join(str(float(x)) for x in MASTER_SCALE_PD) + "]"

# Each book B part's first month and its stand-in PD then.
INITIAL_RECOGNITION_SQL = with_ctes(f"""
SELECT loan_identifier, min(cut_off) AS first_cut_off, arg_min(pd, cut_off) AS initial_pd
FROM (SELECT loan_identifier, cut_off, CAST({_STANDIN_PD_SQL} AS DOUBLE) AS pd FROM recs)
GROUP BY loan_identifier
""", recs=BOOK_B_RECORDS_SQL)

# Rates backfilled with the part's earliest known rate.
BACKFILL_RATE_SQL = with_ctes(f"""
SELECT loan_identifier, cut_off, rate,
       coalesce(rate, (SELECT arg_min(r2.rate, r2.cut_off) FROM rated r2
                       WHERE r2.loan_identifier = rated.loan_identifier AND r2.rate IS NOT NULL)) AS rate_filled
FROM rated
""", recs=BOOK_B_RECORDS_SQL,
    rated=f"SELECT loan_identifier, cut_off, {esma_num('current_interest_rate')} AS rate FROM recs")

# Master-scale class of the stand-in PD at the latest book B cut-off.
MASTER_SCALE_SQL = with_ctes(f"""
SELECT loan_identifier, pd, rating_class, {_SCALE_LIST}[rating_class] AS scale_pd
FROM (SELECT loan_identifier, pd, account_status, {_CLASS_SQL} AS rating_class
      FROM (SELECT loan_identifier, account_status, CAST({_STANDIN_PD_SQL} AS DOUBLE) AS pd FROM recs
            WHERE cut_off = (SELECT max(cut_off) FROM recs)))
""", recs=BOOK_B_RECORDS_SQL)

# The cleaned insurance-evidence register.
INSURANCE_REGISTER_LOAD_SQL = """
SELECT DISTINCT
  last_day(CAST(try_strptime(trim(sheet_name), '%B %y') AS DATE)) AS as_of_date,
  regexp_replace(regexp_replace(trim(nr_pers), '\\.0$', ''), '\\.', '', 'g') AS borrower_identifier,
  CASE WHEN trim(provided) IS NULL OR trim(provided) = '' OR lower(trim(provided)) = 'nan' THEN 'No'
       ELSE trim(provided) END AS provided
FROM insurance_sheets
"""

# Latest forbearance record per part as of the register's latest date.
FORBEARANCE_AS_OF_SQL = """
WITH d AS (SELECT DISTINCT * FROM forbearance_register
           WHERE pool_cut_off_date <= (SELECT max(pool_cut_off_date) FROM forbearance_register)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY loan_identifier ORDER BY pool_cut_off_date DESC, etl_updated DESC,
      forbearance_date DESC NULLS LAST, pool_cut_off_date DESC NULLS LAST, borrower_identifier DESC NULLS LAST,
      eligibility_reason DESC NULLS LAST, forbearance_date DESC NULLS LAST, forbearance_flag DESC NULLS LAST,
      forborne_exposure DESC NULLS LAST, etl_updated DESC NULLS LAST) AS rn
  FROM d)
SELECT loan_identifier, borrower_identifier, pool_cut_off_date, eligibility_reason, forbearance_date,
       forbearance_flag, forborne_exposure
FROM ranked WHERE rn = 1
"""


def _class_sql(pd: str, defaulted: str) -> str:
    return (f"CASE WHEN {pd} IS NULL THEN NULL WHEN {pd} < 0.01 THEN 1 "
            + " ".join(f"WHEN {pd} <= {b} THEN {k}" for k, b in enumerate(MASTER_SCALE_BOUNDS, start=2))
            + f" WHEN ({defaulted}) OR {pd} = 100 THEN 18 END")


def _ltpd_sql(p: str) -> str:
    return f"CASE WHEN {p} = 0 THEN 0 ELSE 100 * (1 - pow(1 - {p} / 100, years)) END"


_LGD_SQL = repr(weighted_standin_lgd() / 100)

# Stand-in staging terms of every book B record (all cut-offs).
_TERMS_SQL = with_ctes(f"""
SELECT *, {_SCALE_LIST}[rating_class] AS p, {_SCALE_LIST}[init_class] AS p0 FROM (
  SELECT r.*, i.initial_pd, {_class_sql('r.pd', "r.account_status = 'DFLT'")} AS rating_class,
         {_class_sql('i.initial_pd', 'false')} AS init_class
  FROM r JOIN i USING (loan_identifier))
""", recs=BOOK_B_RECORDS_SQL, r=f"""
SELECT loan_identifier, borrower_identifier, cut_off, account_status, payment_type,
  {esma_num('number_months_in_arrears')} AS mpd, {esma_num('arrears_balance')} AS arrears,
  {esma_num('current_balance')} AS current_balance, {esma_num('deposit_amount')} AS deposit_amount,
  {esma_num('current_interest_rate')} AS rate,
  CAST(year(CASE WHEN regexp_matches(trim(date_of_loan_maturity), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
                 THEN TRY_CAST(trim(date_of_loan_maturity) AS DATE) END) - year(cut_off) AS DOUBLE) AS years,
  CAST({_STANDIN_PD_SQL} AS DOUBLE) AS pd
FROM recs""", i="SELECT loan_identifier, arg_min(pd, cut_off) AS initial_pd FROM r GROUP BY loan_identifier")

# Original-rule stages at the latest book B cut-off.
IFRS9_STAGE_SQL = f"""
WITH t AS ({_TERMS_SQL}),
ps AS (SELECT *, CASE WHEN p = 100 THEN 3
                      WHEN mpd >= 2 AND p < 100 AND arrears > 0 THEN 2
                      WHEN {_ltpd_sql('p')} > 3 * ({_ltpd_sql('p0')}) THEN 2
                      WHEN rating_class IN (15, 16, 17) THEN 2 ELSE 1 END AS part_stage
       FROM t WHERE cut_off = (SELECT max(cut_off) FROM t))
SELECT loan_identifier, borrower_identifier, part_stage,
       max(part_stage) OVER (PARTITION BY borrower_identifier) AS stage
FROM ps
"""

_INSURANCE = INSURANCE_REGISTER_LOAD_SQL

# Later-rule stages with reasons for every book B record (all cut-offs).
_STAGED_SQL = f"""
WITH t AS ({_TERMS_SQL}),
lagged AS (SELECT *, lag(arrears, 1) OVER (PARTITION BY loan_identifier ORDER BY cut_off) AS arrears_lag_1 FROM t),
cuts AS (SELECT DISTINCT cut_off FROM t),
fb AS (SELECT * FROM (
         SELECT c.cut_off, f.*, row_number() OVER (PARTITION BY c.cut_off, f.loan_identifier
             ORDER BY f.pool_cut_off_date DESC, f.etl_updated DESC, f.forbearance_date DESC NULLS LAST,
                      f.borrower_identifier DESC NULLS LAST, f.eligibility_reason DESC NULLS LAST,
                      f.forbearance_flag DESC NULLS LAST, f.forborne_exposure DESC NULLS LAST) AS rn
         FROM (SELECT DISTINCT * FROM forbearance_register) f JOIN cuts c ON f.pool_cut_off_date <= c.cut_off)
       WHERE rn = 1),
ins AS (SELECT * FROM (
          SELECT c.cut_off, g.borrower_identifier, g.provided, row_number() OVER (
              PARTITION BY c.cut_off, g.borrower_identifier ORDER BY g.as_of_date DESC, g.provided DESC) AS rn
          FROM ({_INSURANCE}) g JOIN cuts c ON g.as_of_date <= last_day(c.cut_off - INTERVAL 1 MONTH))
        WHERE rn = 1),
j AS (SELECT l.*, fb.forbearance_flag AS fl, ins.provided
      FROM lagged l LEFT JOIN fb ON fb.cut_off = l.cut_off AND fb.loan_identifier = l.loan_identifier
      LEFT JOIN ins ON ins.cut_off = l.cut_off AND ins.borrower_identifier = l.borrower_identifier),
ruled AS (SELECT *,
  CASE WHEN p = 100 OR account_status = 'DFLT' THEN 3 WHEN fl = 'Default' THEN 3
       WHEN fl IN ('Performing', 'Probation') THEN 2
       WHEN provided IS NOT NULL AND provided <> 'Yes' THEN 2
       WHEN mpd >= 2 AND p < 100 AND arrears > 0 AND arrears > 0 AND arrears_lag_1 > 0 THEN 2
       WHEN mpd >= 2 AND p < 100 AND arrears > 0 THEN 2
       WHEN {_ltpd_sql('p')} > 3 * ({_ltpd_sql('p0')}) THEN 2
       WHEN rating_class IN (15, 16, 17) THEN 2 ELSE 1 END AS part_stage,
  CASE WHEN p = 100 OR account_status = 'DFLT' THEN '{REASON_PD}' WHEN fl = 'Default' THEN '{REASON_FORB_NPE}'
       WHEN fl IN ('Performing', 'Probation') THEN '{REASON_FORB_PE}'
       WHEN provided IS NOT NULL AND provided <> 'Yes' THEN '{REASON_INSURANCE}'
       WHEN mpd >= 2 AND p < 100 AND arrears > 0 AND arrears > 0 AND arrears_lag_1 > 0 THEN '{REASON_ARREARS}'
       WHEN mpd >= 2 AND p < 100 AND arrears > 0 THEN '{REASON_METHOD}'
       WHEN {_ltpd_sql('p')} > 3 * ({_ltpd_sql('p0')}) THEN '{REASON_LIFETIME}'
       WHEN rating_class IN (15, 16, 17) THEN '{REASON_RATING}' ELSE '{REASON_STAGE1}' END AS part_reason
  FROM j),
worst AS (SELECT cut_off, borrower_identifier, max(part_stage) AS stage FROM ruled GROUP BY 1, 2),
reasons AS (SELECT r.cut_off, r.borrower_identifier, min(r.part_reason) AS reason
            FROM ruled r JOIN worst w ON r.cut_off = w.cut_off AND r.borrower_identifier = w.borrower_identifier
                                      AND r.part_stage = w.stage GROUP BY 1, 2)
SELECT ruled.*, w.stage, rs.reason, CASE WHEN w.stage = 3 THEN 100.0 ELSE ruled.p END AS stage_pd,
       current_balance - coalesce(deposit_amount, 0) AS ead
FROM ruled JOIN worst w USING (cut_off, borrower_identifier) JOIN reasons rs USING (cut_off, borrower_identifier)
"""

_LATEST_STAGED = f"SELECT * FROM ({_STAGED_SQL}) WHERE cut_off = (SELECT max(cut_off) FROM ({_STAGED_SQL}))"

# Later-rule stage, reason and PD at the latest book B cut-off.
IFRS9_STAGE_WITH_REASON_SQL = f"""
SELECT loan_identifier, borrower_identifier, stage, reason, stage_pd AS pd FROM ({_LATEST_STAGED})
"""

# Point ECL of stage 1 and 3 parts at the latest cut-off.
POINT_ECL_SQL = f"""
SELECT loan_identifier, stage, ead,
  CASE WHEN stage = 1 THEN round(CAST(stage_pd / 100 * {_LGD_SQL} * ead AS DECIMAL(38,10)), 2)
       ELSE round(CAST({_LGD_SQL} * ead AS DECIMAL(38,10)), 2) END AS ecl
FROM ({_LATEST_STAGED}) WHERE stage IN (1, 3)
"""

_E_K = ("CASE WHEN payment_type = 'FRXX' THEN ("
        "CASE WHEN rate = 0 THEN (CASE WHEN years IS NULL OR ead IS NULL THEN NULL WHEN years <= 0 THEN 0 ELSE "
        "round(CAST(greatest(ead - k * ead / years, 0) AS DECIMAL(38,10)), 2) END) "
        "WHEN years <= 0 THEN (CASE WHEN k = 0 THEN ead ELSE 0 END) WHEN k = 0 THEN ead "
        "ELSE round(CAST(ead * (pow(1 + rate / 1200, years) - pow(1 + rate / 1200, least(k, years))) "
        "/ nullif(pow(1 + rate / 1200, years) - 1, 0) AS DECIMAL(38,10)), 2) END) "
        "WHEN payment_type = 'FIXE' THEN (CASE WHEN years IS NULL OR ead IS NULL THEN NULL WHEN years <= 0 THEN 0 ELSE "
        "round(CAST(greatest(ead - k * ead / years, 0) AS DECIMAL(38,10)), 2) END) "
        "WHEN payment_type = 'BLLT' THEN (CASE WHEN k <= years THEN ead ELSE 0 END) END")

# Discounted lifetime ECL of stage 2 parts at the latest cut-off.
LIFETIME_ECL_SQL = f"""
SELECT loan_identifier, ead,
  round(CAST(sum((pow(1 - stage_pd / 100, k) - pow(1 - stage_pd / 100, k + 1)) * {_LGD_SQL}
                 * CAST({_E_K} AS DOUBLE) * pow(1 + rate / 100, -k)) AS DECIMAL(38,10)), 2) AS ecl
FROM ({_LATEST_STAGED}) s, (SELECT CAST(range AS DOUBLE) AS k FROM range(0, 37))
WHERE stage = 2
GROUP BY loan_identifier, ead
"""

# Point or lifetime ECL of every book B record (all cut-offs).
_ECL_ALL_SQL = f"""
WITH st AS ({_STAGED_SQL}),
pt AS (SELECT cut_off, loan_identifier, borrower_identifier, stage, reason, ead,
         CASE WHEN stage = 1 THEN round(CAST(stage_pd / 100 * {_LGD_SQL} * ead AS DECIMAL(38,10)), 2)
              ELSE round(CAST({_LGD_SQL} * ead AS DECIMAL(38,10)), 2) END AS ecl
       FROM st WHERE stage IN (1, 3)),
lt AS (SELECT cut_off, loan_identifier, borrower_identifier, stage, reason, ead,
         round(CAST(sum((pow(1 - stage_pd / 100, k) - pow(1 - stage_pd / 100, k + 1)) * {_LGD_SQL}
                        * CAST({_E_K} AS DOUBLE) * pow(1 + rate / 100, -k)) AS DECIMAL(38,10)), 2) AS ecl
       FROM st, (SELECT CAST(range AS DOUBLE) AS k FROM range(0, 37))
       WHERE stage = 2 GROUP BY cut_off, loan_identifier, borrower_identifier, stage, reason, ead)
SELECT cut_off, loan_identifier, borrower_identifier, stage, reason, ead, CAST(ecl AS DOUBLE) AS ecl FROM pt
UNION ALL
SELECT cut_off, loan_identifier, borrower_identifier, stage, reason, ead, CAST(ecl AS DOUBLE) FROM lt
"""

# EAD and ECL by stage and reason at the latest cut-off.
ECL_BY_STAGE_SQL = f"""
WITH e AS ({_ECL_ALL_SQL})
SELECT stage, reason, count(*) AS parts,
  CAST(round(CAST(sum(ead) / 1e6 AS DECIMAL(38,10)), 2) AS DOUBLE) AS ead_m,
  CAST(round(CAST(sum(ecl) / 1000 AS DECIMAL(38,10)), 2) AS DOUBLE) AS ecl_k
FROM e WHERE cut_off = (SELECT max(cut_off) FROM e) GROUP BY stage, reason
"""

# Stages 1 and 2 together, stage 3 and the total at the latest cut-off.
STAGE_GROUP_SUMMARY_SQL = f"""
WITH e AS (SELECT * FROM ({_ECL_ALL_SQL}) WHERE cut_off = (SELECT max(cut_off) FROM ({_ECL_ALL_SQL}))),
g AS (SELECT '1&2' AS stage_group, ead, ecl FROM e WHERE stage IN (1, 2)
      UNION ALL SELECT '3', ead, ecl FROM e WHERE stage = 3
      UNION ALL SELECT 'total', ead, ecl FROM e),
names AS (SELECT * FROM (VALUES ('1&2'), ('3'), ('total')) v(stage_group))
SELECT n.stage_group, count(g.stage_group) AS parts,
  CAST(round(CAST(sum(g.ead) / 1e6 AS DECIMAL(38,10)), 2) AS DOUBLE) AS ead_m,
  CAST(round(CAST(sum(g.ecl) / 1e6 AS DECIMAL(38,10)), 2) AS DOUBLE) AS ecl_m
FROM names n LEFT JOIN g USING (stage_group) GROUP BY n.stage_group
"""

# Coverage per delivered cut-off.
COVERAGE_RATIO_SQL = f"""
SELECT cut_off, sum(ead) AS ead, sum(ecl) AS ecl,
       CASE WHEN sum(ead) <> 0 THEN 100 * sum(ecl) / sum(ead) END AS coverage
FROM ({_ECL_ALL_SQL}) GROUP BY cut_off
"""

_QUARTER = f"""
WITH e AS ({_ECL_ALL_SQL}),
bounds AS (SELECT last_day(max(cut_off) - INTERVAL 3 MONTH) AS a, max(cut_off) AS z FROM e),
rng AS (SELECT e.* FROM e, bounds WHERE e.cut_off BETWEEN bounds.a AND bounds.z)
"""

# Roll-forward per part over the last quarter.
ECL_MOVEMENT_SQL = _QUARTER + """
, per AS (
  SELECT loan_identifier,
    coalesce(max(CASE WHEN cut_off = (SELECT a FROM bounds) THEN coalesce(ecl, 0) END), 0) AS s,
    coalesce(max(CASE WHEN cut_off = (SELECT z FROM bounds) THEN coalesce(ecl, 0) END), 0) AS en,
    coalesce(max(coalesce(ecl, 0)), 0) AS m
  FROM rng GROUP BY loan_identifier
  HAVING bool_or(cut_off = (SELECT a FROM bounds)) OR bool_or(cut_off = (SELECT z FROM bounds)))
SELECT loan_identifier, s AS opening, en AS closing, m AS peak, greatest(0, en - s) AS addition,
  greatest(s - en - 0, 0) AS release, least(0, s) AS usage, en - s AS change, greatest(0, m - s) AS peak_addition,
  greatest(m - en - 0, 0) AS peak_release, least(0, m) AS direct_write_off, greatest(0 - s, 0) AS uncovered,
  en - s - greatest(0, en - s) + greatest(s - en - 0, 0) + least(0, s) AS check_value
FROM per
"""

# Total ECL against the sum of each part's peak over the last quarter.
ECL_VS_PEAK_SQL = _QUARTER + """
, peaks AS (SELECT loan_identifier, max(ecl) AS peak FROM rng GROUP BY loan_identifier)
SELECT cut_off, sum(ecl) AS total_ecl, sum(peak) AS peak_sum FROM rng JOIN peaks USING (loan_identifier)
GROUP BY cut_off
"""

# Parts whose stage differs between the original and later rules at the latest cut-off.
STAGE_CHANGES_SQL = f"""
WITH o AS ({IFRS9_STAGE_SQL}), n AS ({_LATEST_STAGED})
SELECT o.loan_identifier, o.stage AS old_stage, n.stage AS new_stage, n.reason, n.ead
FROM o JOIN n USING (loan_identifier) WHERE o.stage IS DISTINCT FROM n.stage
"""

# Parts of borrowers without insurance evidence, stage before and after the insurance rule.
UNINSURED_STAGE_IMPACT_SQL = f"""
WITH o AS ({IFRS9_STAGE_SQL}),
d AS (SELECT max(cut_off) AS d FROM ({BOOK_B_RECORDS_SQL})),
ins AS (SELECT * FROM (
          SELECT g.borrower_identifier, g.provided,
                 row_number() OVER (PARTITION BY g.borrower_identifier ORDER BY g.as_of_date DESC, g.provided DESC) AS rn
          FROM ({INSURANCE_REGISTER_LOAD_SQL}) g, d WHERE g.as_of_date <= d.d) WHERE rn = 1)
SELECT loan_identifier, borrower_identifier, stage AS old_stage, CASE WHEN stage = 1 THEN 2 ELSE stage END AS new_stage
FROM o WHERE borrower_identifier IN (SELECT borrower_identifier FROM ins WHERE provided <> 'Yes')
"""
