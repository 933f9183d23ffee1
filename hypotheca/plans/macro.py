"""Macroeconomic inputs: gap filling, monthly features, model factors and triggers.

The macro table holds, per country and forecast vintage (``scenario_date``),
a monthly series of actuals and forecasts with three GDP scenarios. Windows
here are always partitioned by (country, vintage): each partition is one
bounded monthly series, so no window runs in a single task over everything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hypotheca.plans.params import as_date, latest_value
from hypotheca.session import new_work_dir
from hypotheca.sources.sinks import replace_partitions
from hypotheca.sources.tables import Tables

SERIES = ["gdp_growth", "inflation", "unemployment", "house_price_index", "mortgage_rate", "gdp_forecast",
          "gdp_forecast_down", "gdp_forecast_neu", "gdp_forecast_up"]
SCENARIOS = ["down", "neu", "up"]


def _series_window():
    return Window.partitionBy("country", "scenario_date").orderBy("reference_date")


def fill_with_latest(series: DataFrame, cols=SERIES) -> DataFrame:
    """Every NULL takes its column's last known value of the whole series
    (per country and vintage), not the previous value: a gap in the middle
    also gets the latest value."""
    whole = _series_window().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return series.withColumns({c: F.coalesce(F.col(c), F.last(c, ignorenulls=True).over(whole)) for c in cols})


def macro_features(series: DataFrame, vintage=None) -> DataFrame:
    """Twelve-month differences per country for one vintage (``None``: each), after filling.

    ``d_ur``, ``d_ir``: twelve-row differences of unemployment and mortgage
    rate; ``d_hpi``: log house-price growth from 13 to 1 rows back; ``d_gdp``
    and its scenarios: the forecast twelve rows ahead minus actual growth.
    """
    if vintage is not None:
        series = series.where(F.col("scenario_date") == F.lit(as_date(vintage)))
    filled = fill_with_latest(series)
    w = _series_window()
    feats = {
        "d_ur": F.col("unemployment") - F.lag("unemployment", 12).over(w),
        "d_ir": F.col("mortgage_rate") - F.lag("mortgage_rate", 12).over(w),
        "d_hpi": F.round(F.ln(F.try_divide(F.lag("house_price_index", 1).over(w),
                                           F.lag("house_price_index", 13).over(w))), 4),
        "d_gdp": F.round(F.lead("gdp_forecast", 12).over(w) - F.col("gdp_growth"), 4),
    }
    for s in SCENARIOS:
        feats[f"d_gdp_{s}"] = F.round(F.lead(f"gdp_forecast_{s}", 12).over(w) - F.col("gdp_growth"), 4)
    return filled.withColumns(feats).select(
        "country", "scenario_date", "reference_date", "unemployment", "mortgage_rate", "house_price_index",
        "d_ur", "d_ir", "d_hpi", "d_gdp", "d_gdp_down", "d_gdp_neu", "d_gdp_up")


def store_macro_features(features: DataFrame, path: str) -> DataFrame:
    """Store one vintage's features; writing a vintage again replaces it only."""
    return replace_partitions(features, path, "scenario_date")


def model_coefficients(params: DataFrame, book: str) -> DataFrame:
    """The book's PD and LGD coefficients pivoted to one row."""
    p = params.where(F.col("book") == book)

    def pick(pset, name):
        return F.max(F.when((F.col("parameter_set") == pset) & (F.col("parameter_name") == name), F.col("value")))
    return p.agg(
        pick("pd_coefficient", "intercept").alias("c0"), pick("pd_coefficient", "d_ur").alias("c1"),
        pick("pd_coefficient", "d_ir").alias("c2"), pick("lgd_coefficient", "intercept").alias("k0"),
        pick("lgd_coefficient", "d_hpi").alias("k1"), pick("lgd_coefficient", "d_gdp").alias("k2"))


def macro_factors(features: DataFrame, params: DataFrame, book: str, country: str = "NL") -> DataFrame:
    """PD factor and house-price scalar per vintage and month, base and per GDP scenario.

    The coefficients are one row, so the cross join is a broadcast of a row.
    """
    coef = F.broadcast(model_coefficients(params, book))
    f = features.where(F.col("country") == country).crossJoin(coef)

    def scalar(gdp):
        return F.exp(F.col("k0") + F.col("k1") * F.col("d_hpi") + F.col("k2") * F.col(gdp))
    return f.select(
        "scenario_date", "reference_date",
        F.exp(F.col("c0") + F.col("c1") * F.col("d_ur") + F.col("c2") * F.col("d_ir")).alias("pd_factor"),
        scalar("d_gdp").alias("hpi_scalar"),
        *[scalar(f"d_gdp_{s}").alias(f"hpi_scalar_{s}") for s in SCENARIOS])


def factors_as_known(factors: DataFrame, lag_months: int) -> DataFrame:
    """One row per month out of the factors of every vintage: the latest one known at
    the cut-off that reads the month, which lies ``lag_months`` after it."""
    cut_off = F.last_day(F.add_months("reference_date", lag_months))
    rest = [c for c in factors.columns if c != "reference_date"]
    return (factors.where(F.col("scenario_date") <= cut_off).groupBy("reference_date")
            .agg(F.max_by(F.struct(*rest), "scenario_date").alias("f")).select("reference_date", "f.*"))


def macro_triggers(series: DataFrame, vintage, country: str = "NL") -> DataFrame:
    """Months where unemployment, mortgage rate or inflation breach the
    investor-tape trigger levels, changes taken four rows earlier, unfilled."""
    w = _series_window()
    s = series.where((F.col("country") == country) & (F.col("scenario_date") == F.lit(as_date(vintage))))
    s = s.withColumns({
        "unemployment_change": F.col("unemployment") - F.lag("unemployment", 4).over(w),
        "mortgage_rate_change": F.col("mortgage_rate") - F.lag("mortgage_rate", 4).over(w),
        "inflation_change": F.col("inflation") - F.lag("inflation", 4).over(w)})
    du, u = F.col("unemployment_change"), F.col("unemployment")
    dr, i = F.col("mortgage_rate_change"), F.col("inflation")
    keep = (F.abs(du) > 5) | (u > 5) | (dr > 2.5) | (i > 6)
    flag = (F.when((du > 5) | (u > 5), F.lit("Trigger: Unemployment Rise / >5%"))
            .when(dr > 2.5, F.lit("Trigger: Interest Rate Rise > 250 bps"))
            .when(i > 6, F.lit("Trigger: Inflation > 6%"))
            .otherwise(F.lit("Normal")))
    return s.where(F.coalesce(keep, F.lit(False))).select(
        "reference_date", "unemployment", "unemployment_change", "mortgage_rate", "mortgage_rate_change",
        "inflation", "inflation_change", flag.alias("control_flag"))


def macro_breaches(series: DataFrame, vintage, until, country: str = "NL") -> DataFrame:
    """Monthly pass or breach of the macro limits up to a date, unfilled; the
    rate change is over twelve rows of the whole vintage."""
    w = _series_window()
    s = series.where((F.col("country") == country) & (F.col("scenario_date") == F.lit(as_date(vintage))))
    s = s.withColumn("rate_change", F.col("mortgage_rate") - F.lag("mortgage_rate", 12).over(w))
    s = s.where((F.col("reference_date") <= F.lit(as_date(until)))
                & (F.col("unemployment").isNotNull() | F.col("mortgage_rate").isNotNull()))
    flag = (F.when(F.col("unemployment") >= 5, F.lit("Breach: Unemployment >= 5%"))
            .when(F.col("inflation") >= 6, F.lit("Breach: Inflation >= 6%"))
            .when(F.col("rate_change") >= 3, F.lit("Breach: Mortgage Rate Rise >= 300 bps"))
            .otherwise(F.lit("Pass")))
    return s.select("reference_date", "unemployment", "inflation", "mortgage_rate", "rate_change",
                    flag.alias("control_flag"))


# ---------------------------------------------------------------- jobs

def latest_vintage(series: DataFrame):
    return latest_value(series, "scenario_date")


def macro_fill_latest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fill_with_latest(Tables(spark, data_dir).macro_series).select(
        "country", "scenario_date", "reference_date", *SERIES)


def macro_scenario_refresh_job(spark: SparkSession, data_dir: str, vintage=None, path: str | None = None) -> DataFrame:
    """Refresh one vintage (default: the latest) in the feature table at ``path``
    (default: a new one); returns the vintage as stored."""
    series = Tables(spark, data_dir).macro_series
    vintage = as_date(vintage) or latest_vintage(series)
    stored = store_macro_features(macro_features(series, vintage), path or new_work_dir(spark, "macro_features"))
    return stored.where(F.col("scenario_date") == F.lit(vintage))


def macro_factors_job(spark: SparkSession, data_dir: str, vintage=None, book: str = "A") -> DataFrame:
    t = Tables(spark, data_dir)
    series = t.macro_series
    return macro_factors(macro_features(series, vintage or latest_vintage(series)), t.model_parameters, book).drop("scenario_date")


def macro_triggers_job(spark: SparkSession, data_dir: str, vintage=None) -> DataFrame:
    series = Tables(spark, data_dir).macro_series
    return macro_triggers(series, vintage or latest_vintage(series))


def macro_breaches_job(spark: SparkSession, data_dir: str, vintage=None, until=None) -> DataFrame:
    """Breaches of one vintage up to a date (default: the vintage date)."""
    series = Tables(spark, data_dir).macro_series
    v = vintage or latest_vintage(series)
    return macro_breaches(series, v, until or v)


# ---------------------------------------------------------------- reference SQL

_FILL = ",\n  ".join(
    f"coalesce({c}, last_value({c} IGNORE NULLS) OVER (PARTITION BY country, scenario_date ORDER BY reference_date "
    f"ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS {c}" for c in SERIES)

# Every macro row with gaps filled by the series' last known value.
MACRO_FILL_LATEST_SQL = f"""
SELECT country, scenario_date, reference_date,
  {_FILL}
FROM macro_series
"""

_W = "OVER (PARTITION BY country, scenario_date ORDER BY reference_date)"

# Features of the latest vintage.
MACRO_SCENARIO_REFRESH_SQL = f"""
WITH filled AS (
  SELECT * FROM ({MACRO_FILL_LATEST_SQL}) WHERE scenario_date = (SELECT max(scenario_date) FROM macro_series)
)
SELECT country, scenario_date, reference_date, unemployment, mortgage_rate, house_price_index,
  unemployment - lag(unemployment, 12) {_W} AS d_ur,
  mortgage_rate - lag(mortgage_rate, 12) {_W} AS d_ir,
  round(CAST(ln(lag(house_price_index, 1) {_W} / nullif(lag(house_price_index, 13) {_W}, 0)) AS DECIMAL(38,10)), 4)
    AS d_hpi,
  round(CAST(lead(gdp_forecast, 12) {_W} - gdp_growth AS DECIMAL(38,10)), 4) AS d_gdp,
  round(CAST(lead(gdp_forecast_down, 12) {_W} - gdp_growth AS DECIMAL(38,10)), 4) AS d_gdp_down,
  round(CAST(lead(gdp_forecast_neu, 12) {_W} - gdp_growth AS DECIMAL(38,10)), 4) AS d_gdp_neu,
  round(CAST(lead(gdp_forecast_up, 12) {_W} - gdp_growth AS DECIMAL(38,10)), 4) AS d_gdp_up
FROM filled
"""

# PD factor and house-price scalars of book A for the latest vintage, country NL.
MACRO_FACTORS_SQL = f"""
WITH f AS ({MACRO_SCENARIO_REFRESH_SQL}),
c0 AS (SELECT value FROM model_parameters WHERE book = 'A' AND parameter_set = 'pd_coefficient' AND parameter_name = 'intercept'),
c1 AS (SELECT value FROM model_parameters WHERE book = 'A' AND parameter_set = 'pd_coefficient' AND parameter_name = 'd_ur'),
c2 AS (SELECT value FROM model_parameters WHERE book = 'A' AND parameter_set = 'pd_coefficient' AND parameter_name = 'd_ir'),
k0 AS (SELECT value FROM model_parameters WHERE book = 'A' AND parameter_set = 'lgd_coefficient' AND parameter_name = 'intercept'),
k1 AS (SELECT value FROM model_parameters WHERE book = 'A' AND parameter_set = 'lgd_coefficient' AND parameter_name = 'd_hpi'),
k2 AS (SELECT value FROM model_parameters WHERE book = 'A' AND parameter_set = 'lgd_coefficient' AND parameter_name = 'd_gdp')
SELECT f.reference_date,
  exp(c0.value + c1.value * d_ur + c2.value * d_ir) AS pd_factor,
  exp(k0.value + k1.value * d_hpi + k2.value * d_gdp) AS hpi_scalar,
  exp(k0.value + k1.value * d_hpi + k2.value * d_gdp_down) AS hpi_scalar_down,
  exp(k0.value + k1.value * d_hpi + k2.value * d_gdp_neu) AS hpi_scalar_neu,
  exp(k0.value + k1.value * d_hpi + k2.value * d_gdp_up) AS hpi_scalar_up
FROM f, c0, c1, c2, k0, k1, k2
WHERE f.country = 'NL'
"""

# Trigger months of the latest vintage, country NL.
MACRO_TRIGGERS_SQL = """
WITH s AS (
  SELECT reference_date, unemployment, mortgage_rate, inflation,
    unemployment - lag(unemployment, 4) OVER (ORDER BY reference_date) AS unemployment_change,
    mortgage_rate - lag(mortgage_rate, 4) OVER (ORDER BY reference_date) AS mortgage_rate_change,
    inflation - lag(inflation, 4) OVER (ORDER BY reference_date) AS inflation_change
  FROM macro_series
  WHERE country = 'NL' AND scenario_date = (SELECT max(scenario_date) FROM macro_series)
)
SELECT reference_date, unemployment, unemployment_change, mortgage_rate, mortgage_rate_change,
  inflation, inflation_change,
  CASE WHEN unemployment_change > 5 OR unemployment > 5 THEN 'Trigger: Unemployment Rise / >5%'
       WHEN mortgage_rate_change > 2.5 THEN 'Trigger: Interest Rate Rise > 250 bps'
       WHEN inflation > 6 THEN 'Trigger: Inflation > 6%'
       ELSE 'Normal' END AS control_flag
FROM s
WHERE abs(unemployment_change) > 5 OR unemployment > 5 OR mortgage_rate_change > 2.5 OR inflation > 6
"""

# Pass or breach per month of the latest vintage up to the vintage date, country NL.
MACRO_BREACHES_SQL = """
WITH s AS (
  SELECT reference_date, unemployment, inflation, mortgage_rate,
    mortgage_rate - lag(mortgage_rate, 12) OVER (ORDER BY reference_date) AS rate_change
  FROM macro_series
  WHERE country = 'NL' AND scenario_date = (SELECT max(scenario_date) FROM macro_series)
)
SELECT reference_date, unemployment, inflation, mortgage_rate, rate_change,
  CASE WHEN unemployment >= 5 THEN 'Breach: Unemployment >= 5%'
       WHEN inflation >= 6 THEN 'Breach: Inflation >= 6%'
       WHEN rate_change >= 3 THEN 'Breach: Mortgage Rate Rise >= 300 bps'
       ELSE 'Pass' END AS control_flag
FROM s
WHERE reference_date <= (SELECT max(scenario_date) FROM macro_series)
  AND (unemployment IS NOT NULL OR mortgage_rate IS NOT NULL)
"""
