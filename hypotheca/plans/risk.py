"""Risk parameters per part: foreclosure frequency, PD, LGD, expected loss.

One model serves both books; the differences between the books' rule sets
are fields of a ``BookProfile`` rather than separate code paths. Parameters
(coefficients, lookup grids, portfolio constants) are small DataFrames: the
pivoted parameter row is broadcast (one row), and the grids are broadcast
after a size check, with a shuffle join past the limit.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hypotheca.plans import arrears, exposure, ifrs9, macro, tapes
from hypotheca.plans.params import as_date
from hypotheca.sources.files import file_cut_off
from hypotheca.sources.sinks import materialize
from hypotheca.sources.tables import Tables

SCENARIOS = ["down", "neu", "up"]
# Energy labels without a value haircut at foreclosure; others lose 3.7%.
NO_HAIRCUT_LABELS = ["A", "B", "C"]
ENERGY_HAIRCUT = 0.963
# Labels without the foreclosure-frequency add-on (percentage points).
NO_ADDON_LABELS = ["A", "B"]
ENERGY_ADDON = 0.34
# Seven-year cumulative frequency to a yearly rate.
ANNUALISE_POWER = 0.1428571
LGD_FLOOR = 5.0
# Yearly survival in the performance trigger, capped at seven years.
TRIGGER_SURVIVAL = 0.997
TRIGGER_MAX_YEARS = 7


@dataclasses.dataclass(frozen=True)
class BookProfile:
    """Where the two books' rule sets differ."""
    book: str
    bridge_months: int
    macro_lag_months: int
    missing_income_factor: float | None
    class18_needs_arrears: bool
    forced_default_by_ratio: bool
    cap_frequency: bool = True


BOOK_A = BookProfile("A", bridge_months=24, macro_lag_months=0, missing_income_factor=None,
                     class18_needs_arrears=False, forced_default_by_ratio=True)
BOOK_B = BookProfile("B", bridge_months=30, macro_lag_months=1, missing_income_factor=1.0,
                     class18_needs_arrears=True, forced_default_by_ratio=False)


def portfolio_parameters(params: DataFrame, book: str) -> DataFrame:
    """The book's scalar parameters pivoted to one row."""
    p = params.where(F.col("book") == book)
    names = {("portfolio", "cure_rate"): "cure_rate", ("portfolio", "servicing_cost"): "servicing_cost",
             ("portfolio", "fixed_cost"): "fixed_cost", ("portfolio", "required_equity"): "required_equity",
             ("foreclosure", "discount"): "sale_discount", ("foreclosure", "surcharge"): "variable_cost",
             ("scenario_weight", "down"): "w_down", ("scenario_weight", "neutral"): "w_neu",
             ("scenario_weight", "up"): "w_up"}
    return p.agg(*[F.max(F.when((F.col("parameter_set") == s) & (F.col("parameter_name") == n), F.col("value")))
                   .alias(alias) for (s, n), alias in names.items()])


def _grid(grids: DataFrame, book: str, grid: str, k1: str, k2: str | None, value: str) -> DataFrame:
    g = grids.where((F.col("book") == book) & (F.col("grid") == grid))
    cols = [F.col("key_1").alias(k1)] + ([F.col("key_2").alias(k2)] if k2 else []) + [F.col("value").alias(value)]
    return g.select(*cols)


def model_inputs(tape: DataFrame, history: DataFrame | None, cut_off, profile: BookProfile, rows: Column | None = None) -> DataFrame:
    """Exposure features, affordability, bands, borrower sums and arrears
    counter, for one cut-off or (``None``) every cut-off at once, or for chosen ``rows``.
    Book A counts months in arrears from its delivered dates and needs no ``history`` of states."""
    f = exposure.affordability(exposure.exposure_features(tape, cut_off, profile.bridge_months),
                               [F.sum("net_balance").alias("borrower_balance"),
                                F.sum("current_valuation_amount").alias("borrower_valuation")], rows)
    if history is not None:
        h = history.select("pool_cut_off_date", "loan_identifier",
                           F.col("consecutive_months_in_arrears").alias("_hist_n"), "months_in_arrears")
        if cut_off is not None:
            h = h.where(F.col("pool_cut_off_date") == F.lit(as_date(cut_off)))
        f = f.join(h, ["pool_cut_off_date", "loan_identifier"], "left")
    # The bands come after the joins, so that they are not shuffled.
    f = exposure.risk_bands(f)
    n = F.col("arrears_counter") if profile.book == "A" else F.coalesce(F.col("_hist_n"), F.lit(0))
    ratio = F.round(F.try_divide(100 * F.col("arrears_balance"), F.col("borrower_balance")), 1)
    return f.withColumns({"n": n, "arrears_ratio": ratio})


def foreclosure_frequency(inputs: DataFrame, grids: DataFrame, labels: DataFrame | None, profile: BookProfile,
                          forced: DataFrame | None = None) -> DataFrame:
    """Annual foreclosure frequency from four grids, the arrears floor, the
    energy add-on and forced defaults; ``lookup_missing`` flags a missed grid.
    Without ``labels``, the inputs bring their ``energy_label``; a row without a month has none.
    ``forced`` lists book B's borrowers whose default was set by hand, and since when."""
    b = profile.book
    if labels is None:
        labelled = inputs.withColumn("energy_label", F.when(F.col("pool_cut_off_date").isNotNull(), F.col("energy_label")))
    else:
        lab_keys = ["pool_cut_off_date", "loan_identifier"] if "pool_cut_off_date" in labels.columns \
            else ["loan_identifier"]
        labelled = inputs.join(labels.select(*lab_keys, "energy_label"), lab_keys, "left")
    x = (labelled
         .join(_grid(grids, b, "baseline", "_k_ltv", "_k_dti", "baseline_ff"),
               (F.col("ltv_class").cast("string") == F.col("_k_ltv"))
               & (F.col("dti_class").cast("string") == F.col("_k_dti")), "left")
         .join(_grid(grids, b, "interest_only", "_k_oltv", "_k_rem", "io_factor"),
               (F.col("oltv_term_class") == F.col("_k_oltv")) & (F.col("remaining_term_class") == F.col("_k_rem")),
               "left")
         .join(_grid(grids, b, "income", "_k_emp", None, "income_factor"),
               F.col("employment").cast("string") == F.col("_k_emp"), "left")
         .join(_grid(grids, b, "arrears_floor", "_k_n", None, "floor_lookup"),
               F.col("n").cast("string") == F.col("_k_n"), "left"))
    status, n, ratio = F.col("account_status"), F.col("n"), F.col("arrears_ratio")
    base = F.when(F.col("is_bridge"), F.lit(0.0)).otherwise(F.col("baseline_ff"))
    io = F.when((F.col("dti_class") == 0) | (F.col("payment_type") != 6), F.lit(1.0)).otherwise(F.col("io_factor"))
    income = F.col("income_factor")
    if profile.missing_income_factor is not None:
        income = F.coalesce(income, F.lit(profile.missing_income_factor))
    floor = (F.when(status.isin(2, 3) & (n >= 3) & (F.round(ratio, 1) >= 1), F.lit(1.0))
             .when((n > 4) & (F.col("arrears_balance") > 5), F.lit(0.55))
             .when((n > 4) & (F.col("arrears_balance") < 5), F.lit(0.0))
             .otherwise(F.col("floor_lookup")))
    addon = F.when(F.col("energy_label").isin(NO_ADDON_LABELS), F.lit(0.0)).otherwise(F.lit(ENERGY_ADDON))
    ff = 100 * F.greatest(base * io * income, floor) + addon
    if profile.cap_frequency:
        ff = F.least(ff, F.lit(100.0))
    if profile.forced_default_by_ratio:
        forced_col = F.coalesce(status.isin(2, 3) & (ratio > 1), F.lit(False))
    else:
        forced_col = F.coalesce(F.col("_forced_since") <= F.col("pool_cut_off_date"), F.lit(False))
        x = x.join(forced.groupBy(F.col("person_number").cast("string").alias("borrower_identifier"))
                   .agg(F.min("since_date").alias("_forced_since")), "borrower_identifier", "left")
    annual = F.when(forced_col, F.lit(100.0)).otherwise(100 * (1 - F.pow(1 - ff / 100, ANNUALISE_POWER)))
    missing = (F.col("baseline_ff").isNull() & ~F.col("is_bridge")) | F.col("income_factor").isNull() \
        | (F.col("io_factor").isNull() & (F.col("payment_type") == 6) & (F.col("dti_class") != 0))
    return x.withColumns({"ff": ff, "forced_default": forced_col, "lookup_missing": F.coalesce(missing, F.lit(False))}) \
        .withColumn("annual_ff", annual)


def point_in_time_pd(ff: DataFrame, factors: DataFrame, params_row: DataFrame,
                     profile: BookProfile) -> DataFrame:
    """TTC PD grossed up for cures, times the macro PD factor of the month
    the book's profile names (the cut-off or the month-end before); ``factors``
    has one row per month. A scenario has a PD of its own where
    ``factors`` has a ``pd_factor_<scenario>``, and the base PD otherwise."""
    month = F.last_day(F.add_months(F.col("pool_cut_off_date"), -profile.macro_lag_months))
    x = ff.crossJoin(F.broadcast(params_row)).join(
        F.broadcast(factors), month == F.col("reference_date"), "left").drop("reference_date")
    hundred = F.col("annual_ff") == 100
    ttc = F.when(hundred, F.lit(100.0)).otherwise(F.col("annual_ff") / (1 - F.col("cure_rate")))
    pit = F.when(hundred, F.lit(100.0)).otherwise(ttc * F.col("pd_factor"))
    x = x.withColumns({"pd_ttc": ttc, "pd_pit": pit})
    status3 = F.col("account_status") == 3
    default_test = status3 | hundred
    if profile.class18_needs_arrears:
        default_test = (status3 & (F.col("n") >= 3) & (F.col("arrears_ratio") >= 1)) | hundred
    cls = ifrs9.rating_class(F.col("pd_pit"), default_test)
    x = x.withColumn("rating_class", cls).withColumn("scale_pd", ifrs9.scale_pd(F.col("rating_class")))

    def scenario_pd(scenario: str) -> Column:
        factor = f"pd_factor_{scenario}"
        if factor not in factors.columns:
            return F.col("scale_pd")
        return ifrs9.scale_pd(ifrs9.rating_class(F.when(hundred, F.lit(100.0)).otherwise(F.col("pd_ttc") * F.col(factor)),
                                                 default_test))
    return x.withColumns({f"pd_{s}": scenario_pd(s) for s in SCENARIOS})


def foreclosure_value(pd: DataFrame, scalar_col: str = "hpi_scalar") -> Column:
    """Recovery: pro-rata collateral, indexed, energy haircut, sale costs, floored at the guarantee."""
    collateral = F.try_divide(F.col("net_balance"), F.col("borrower_balance")) * F.col("borrower_valuation")
    haircut = F.when(F.col("energy_label").isin(NO_HAIRCUT_LABELS), F.lit(1.0)).otherwise(F.lit(ENERGY_HAIRCUT))
    adjusted = F.col(scalar_col) * collateral * haircut
    return F.greatest(F.col("guaranteed_value"), adjusted * (1 - F.col("sale_discount") - F.col("variable_cost")))


def loss_given_default(recovery: Column) -> Column:
    bal = F.col("net_balance")
    pit = F.when(F.col("is_bridge") | (bal == 0), F.lit(0.0)).otherwise(
        100 * (1 - F.col("cure_rate")) * F.greatest(F.lit(0.0), 1 - F.try_divide(recovery, bal)))
    return F.when(F.col("is_bridge"), F.lit(0.0)).otherwise(F.greatest(F.lit(LGD_FLOOR), pit))


def risk_table(pd: DataFrame, grids: DataFrame) -> DataFrame:
    """LGD per scenario, weighted values, one-year loss, trigger, province, RWA."""
    cols = {"collateral_value": F.try_divide(F.col("net_balance"), F.col("borrower_balance"))
            * F.col("borrower_valuation")}
    for s in [None] + SCENARIOS:
        suffix = "" if s is None else f"_{s}"
        rec = foreclosure_value(pd, f"hpi_scalar{suffix}")
        cols[f"recovery{suffix}"] = rec
        cols[f"lgd{suffix}"] = loss_given_default(rec)
    x = pd.withColumns(cols)
    w = {s: F.col(f"w_{s}") for s in SCENARIOS}
    x = x.withColumns({
        "pd_weighted": sum(w[s] * F.col(f"pd_{s}") for s in SCENARIOS),
        **{f"loss_{s}": F.col(f"pd_{s}") / 100 * F.col(f"lgd_{s}") / 100 * F.col("net_balance") for s in SCENARIOS},
        "lgd_weighted": sum(w[s] * F.col(f"lgd_{s}") for s in SCENARIOS)})
    x = x.withColumns({
        "loss_1y": F.col("scale_pd") / 100 * F.col("lgd") / 100 * F.col("net_balance"),
        "loss_1y_weighted": sum(w[s] * F.col(f"loss_{s}") for s in SCENARIOS),
        "performance_trigger": (1 - F.pow(F.lit(TRIGGER_SURVIVAL), F.least(F.greatest(
            F.col("remaining_term"), F.lit(0)), F.lit(TRIGGER_MAX_YEARS)).cast("double"))) * F.col("original_balance"),
        "rwa": exposure.risk_weighted_assets(None)})
    prov = grids.where(F.col("grid") == "province").select(
        F.col("key_1").alias("geographic_region_list"), F.col("key_2").alias("province_name"),
        F.col("value").cast("int").alias("province_code"))
    return x.join(prov, "geographic_region_list", "left")


RISK_COLUMNS = ["pool_cut_off_date", "loan_identifier", "borrower_identifier", "segment", "account_status",
                "payment_type", "loan_term", "remaining_term", "is_bridge", "net_balance", "undrawn",
                "current_interest_rate", "current_loan_to_value", "energy_label", "n", "arrears_ratio",
                "ff", "annual_ff", "forced_default", "lookup_missing", "pd_factor", "pd_ttc", "pd_pit",
                "rating_class", "scale_pd", "hpi_scalar", "collateral_value", "recovery", "lgd", "lgd_down",
                "lgd_neu", "lgd_up", "pd_down", "pd_neu", "pd_up", "loss_down", "loss_neu", "loss_up", "pd_weighted", "lgd_weighted", "loss_1y", "loss_1y_weighted",
                "performance_trigger", "province_name", "province_code", "rwa"]


# The last column that the model reads in the order by which book A's tape is read; so all before it are read too.
MODEL_TAPE_COLUMNS = ["geographic_region_list"]


def risk_run(tape: DataFrame, history: DataFrame | None, labels: DataFrame | None, series: DataFrame, params: DataFrame,
             grids: DataFrame, cut_off, profile: BookProfile, vintage=None,
             forced: DataFrame | None = None, with_columns: Sequence[str] = (), rows: Column | None = None) -> DataFrame:
    """The monthly risk steps of one book at one cut-off, or at every cut-off
    of the history when ``cut_off`` is ``None``, as one plan. Each cut-off reads the
    macro vintage that was the latest then, unless a ``vintage`` is given.
    ``with_columns`` names columns of the tape to return as well, ``rows`` chooses the
    rows of the tape to model; borrowers' totals span all their parts."""
    factors = macro.macro_factors(macro.macro_features(series, vintage), params, profile.book)
    if vintage is None:
        factors = macro.factors_as_known(factors, profile.macro_lag_months)
    inputs = model_inputs(tape, history, cut_off, profile, rows)
    ff = foreclosure_frequency(inputs, grids, labels, profile, forced)
    pd = point_in_time_pd(ff, factors, portfolio_parameters(params, profile.book), profile)
    return risk_table(pd, grids).select(*RISK_COLUMNS, *with_columns)


def portfolio_stats(risk: DataFrame, params: DataFrame, book: str) -> DataFrame:
    """Per segment and in total: customers, balances, largest borrower
    exposure, RWA, balance-weighted rate, PD (PD 100 left out), LGD and LTV,
    capital and return on equity. Two grouping-sets passes: borrowers, then
    segments."""
    p = portfolio_parameters(params, book)
    r = risk.where(F.col("net_balance") > 0) if book == "A" else risk
    per_borrower = (r.groupingSets([["segment", "borrower_identifier"], ["borrower_identifier"]],
                                   "segment", "borrower_identifier")
                    .agg(F.sum("net_balance").alias("b_bal"), F.grouping("segment").alias("_total")))
    largest = (per_borrower.groupBy(F.when(F.col("_total") == 1, F.lit("total")).otherwise(F.col("segment"))
                                    .alias("segment")).agg(F.max("b_bal").alias("largest_exposure")))
    bal = F.col("net_balance")
    live = F.col("scale_pd") < 100
    g = (r.groupingSets([["segment"], []], "segment").agg(
        F.grouping("segment").alias("_total"),
        F.count_distinct("borrower_identifier").alias("customers"), F.count(F.lit(1)).alias("parts"),
        F.sum(bal).alias("balance"), F.sum("undrawn").alias("undrawn"), F.sum("rwa").alias("rwa"),
        F.round(F.try_divide(F.sum(bal * F.col("current_interest_rate")), F.sum(bal)), 2).alias("weighted_rate"),
        F.round(F.try_divide(F.sum(F.when(live, bal * F.col("scale_pd"))), F.sum(F.when(live, bal))), 2)
        .alias("weighted_pd"),
        F.round(F.try_divide(F.sum(bal * F.col("lgd")), F.sum(bal)), 2).alias("weighted_lgd"),
        F.round(F.try_divide(F.sum(bal * F.col("current_loan_to_value")), F.sum(bal)), 2).alias("weighted_ltv"),
        F.sum("loss_1y").alias("loss_1y"))
        .withColumn("segment", F.when(F.col("_total") == 1, F.lit("total")).otherwise(F.col("segment"))))
    g = g.join(largest, "segment", "left").crossJoin(F.broadcast(p))
    rwa_pct = F.round(F.try_divide(100 * F.col("rwa"), F.col("balance")), 2)
    g = g.withColumns({"rwa_pct": rwa_pct,
                       "capital": F.round(F.col("rwa") * F.col("required_equity")),
                       "capital_pct": F.round(rwa_pct * F.col("required_equity"), 2),
                       "coupon": F.col("weighted_rate") - 100 * F.col("servicing_cost")})
    g = g.withColumn("roe", F.try_divide(100 * (F.col("coupon") - 100 * F.col("fixed_cost")), F.col("capital_pct")))
    return g.select("segment", "customers", "parts", "balance", "largest_exposure", "undrawn", "rwa", "rwa_pct",
                    "weighted_rate", "weighted_pd", "weighted_lgd", "weighted_ltv", "loss_1y", "capital",
                    "capital_pct", "coupon", "roe")


def portfolio_summary(stats: DataFrame, report_date) -> DataFrame:
    """The total row with the largest exposure in thousands."""
    return stats.where(F.col("segment") == "total").select(
        F.lit(as_date(report_date)).alias("report_date"), "customers", "parts", "balance",
        F.round(F.col("largest_exposure") / 1000, 2).alias("largest_exposure_k"), "rwa", "weighted_pd",
        "weighted_lgd", "capital", "roe")


def scenario_divergence(risk: DataFrame) -> DataFrame:
    """Parts whose PD is not the same in every scenario."""
    rows = risk.select("loan_identifier", F.explode(F.create_map(
        *[x for s in SCENARIOS for x in (F.lit(s), F.col(f"pd_{s}"))])).alias("scenario", "pd"))
    return (rows.groupBy("loan_identifier")
            .agg(*[F.max(F.when(F.col("scenario") == s, F.col("pd"))).alias(f"pd_{s}") for s in SCENARIOS],
                 F.count_distinct("pd").alias("_values"))
            .where(F.col("_values") > 1).drop("_values"))


# ---------------------------------------------------------------- jobs

def book_a_risk(spark: SparkSession, data_dir: str, cut_off=None) -> DataFrame:
    """Book A's risk steps at a cut-off (default: the latest delivered).

    Only the arrears states need the months before; they read the tape's few columns on
    exposures. The whole rows of the cut-off are typed once and stored, as several steps read them."""
    t = Tables(spark, data_dir)
    d = as_date(cut_off) if cut_off else tapes.latest_raw_cut_off(t.ecb_tape_raw)
    month = materialize(tapes.book_a_tape(t.ecb_tape_raw.where(tapes.delivered_at(d)), MODEL_TAPE_COLUMNS), "book_a_month")
    exposures = materialize(tapes.book_a_tape(t.ecb_tape_raw, tapes.EXPOSURE_TAPE_COLUMNS), "book_a_exposures")
    return risk_run(month, arrears.arrears_history(exposures), exposure.energy_label_from_property(month, d), t.macro_series,
                    t.model_parameters, t.ff_lookup, d, BOOK_A)


def book_b_risk(spark: SparkSession, data_dir: str, cut_off=None) -> DataFrame:
    """Book B's risk steps on its ESMA deliveries converted to the ECB layout."""
    from hypotheca.plans import controls
    t = Tables(spark, data_dir)
    d = as_date(cut_off) if cut_off else tapes.latest_book_b_cut_off(t.esma_loans_raw)
    delivered = file_cut_off("etl_source_file") == F.lit(d)
    month = materialize(tapes.esma_to_ecb(t.esma_loans_raw.where(delivered), t.esma_collateral_raw.where(delivered)), "book_b_month")
    labels = controls.energy_label_from_register(tapes.book_b_records(t.esma_loans_raw, []), t.source_collateral, d)
    return risk_run(month, arrears.book_b_arrears_history(t.esma_loans_raw), labels, t.macro_series, t.model_parameters, t.ff_lookup,
                    d, BOOK_B, forced=t.forced_defaults)


def foreclosure_frequency_job(spark: SparkSession, data_dir: str, cut_off=None) -> DataFrame:
    return book_a_risk(spark, data_dir, cut_off).select(
        "loan_identifier", "energy_label", "n", "arrears_ratio", "ff", "annual_ff", "forced_default",
        "lookup_missing")


def point_in_time_pd_job(spark: SparkSession, data_dir: str, cut_off=None) -> DataFrame:
    return book_a_risk(spark, data_dir, cut_off).select(
        "loan_identifier", "annual_ff", "pd_factor", "pd_ttc", "pd_pit", "rating_class", "scale_pd")


def foreclosure_value_job(spark: SparkSession, data_dir: str, cut_off=None) -> DataFrame:
    return book_a_risk(spark, data_dir, cut_off).select(
        "loan_identifier", "net_balance", "collateral_value", "hpi_scalar", "energy_label", "recovery")


def loss_given_default_job(spark: SparkSession, data_dir: str, cut_off=None) -> DataFrame:
    return book_a_risk(spark, data_dir, cut_off).select(
        "loan_identifier", "is_bridge", "lgd", "lgd_down", "lgd_neu", "lgd_up", "lgd_weighted")


def expected_loss_one_year_job(spark: SparkSession, data_dir: str, cut_off=None) -> DataFrame:
    return book_a_risk(spark, data_dir, cut_off).select(
        "loan_identifier", "scale_pd", "lgd", "net_balance", "loss_1y", "performance_trigger", "province_name",
        "province_code")


def scenario_risk_job(spark: SparkSession, data_dir: str, cut_off=None) -> DataFrame:
    """Scenario PD, LGD and loss of both books' parts."""
    a = book_a_risk(spark, data_dir, cut_off).withColumn("book", F.lit("A"))
    b = book_b_risk(spark, data_dir, cut_off).withColumn("book", F.lit("B"))
    cols = ["book", "loan_identifier", *[f"{what}_{s}" for what in ("pd", "lgd", "loss") for s in SCENARIOS],
            "pd_weighted", "lgd_weighted", "loss_1y_weighted"]
    return a.select(*cols).unionByName(b.select(*cols))


def scenario_divergence_job(spark: SparkSession, data_dir: str, cut_off=None) -> DataFrame:
    """Parts whose down and up PD differ; empty when only LGD varies by scenario."""
    return scenario_divergence(book_a_risk(spark, data_dir, cut_off))


def _book_a_stats(spark: SparkSession, data_dir: str, cut_off) -> DataFrame:
    # The statistics read the risk table several times, so it is stored first.
    parts = materialize(book_a_risk(spark, data_dir, cut_off), "book_a_risk")
    return portfolio_stats(parts, Tables(spark, data_dir).model_parameters, "A")


def portfolio_stats_job(spark: SparkSession, data_dir: str, cut_off=None) -> DataFrame:
    return _book_a_stats(spark, data_dir, cut_off)


def portfolio_summary_job(spark: SparkSession, data_dir: str, cut_off=None) -> DataFrame:
    d = as_date(cut_off) if cut_off else tapes.latest_raw_cut_off(Tables(spark, data_dir).ecb_tape_raw)
    return portfolio_summary(_book_a_stats(spark, data_dir, d), d)
