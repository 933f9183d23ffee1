"""Building blocks of the reference SQL (DuckDB dialect) that states what jobs return.

Each constant is an independent statement of one job's result over the stored
tables, registered as views under their own names. The test suite runs the
Spark job and the statement on the same tables and compares the rows. The
statements follow the plain relational shape (window ranking, join-back,
unions) on purpose, so that they check the Spark plans' rewrites.
"""

from __future__ import annotations

from hypotheca.sources.tables import ECB_TIE_ORDER, ESMA_TIE_ORDER

_ND = "('ND','ND,1','ND,2','ND,3','ND,4','ND,5','ND,6')"


def _num(c: str, t: str = "DOUBLE", zero: bool = False) -> str:
    fallback = "0" if zero else "NULL"
    return (f"CASE WHEN {c} IN {_ND} OR regexp_matches({c}, '[A-Za-z]') THEN {fallback} "
            f"ELSE TRY_CAST({c} AS {t}) END")


def _dmy(c: str) -> str:
    s = f"regexp_replace(trim({c}), '[./]', '-', 'g')"
    return f"CASE WHEN length({s}) = 10 THEN CAST(try_strptime({s}, '%d-%m-%Y') AS DATE) END"


def _ecb_date(c: str, style: str) -> str:
    if style == "dmy":
        parsed = _dmy(c)
    else:
        parsed = (f"CASE WHEN regexp_matches(trim({c}), '^[0-9]{{4}}-[0-9]{{2}}$') "
                  f"THEN CAST(try_strptime(trim({c}) || '-01', '%Y-%m-%d') AS DATE) END")
    return f"CASE WHEN {c} IN {_ND} OR regexp_matches({c}, '[A-Za-z]') THEN NULL ELSE {parsed} END"


def _txt(c: str) -> str:
    return f"CASE WHEN {c} IN {_ND} THEN NULL ELSE {c} END"


_TEXT = ["pool_identifier", "loan_identifier", "borrower_identifier", "property_identifier",
         "geographic_region_list"]
_YM = ["loan_origination_date", "date_of_loan_maturity"]
_DMY = ["date_last_current", "date_last_in_arrears"]
_INTS = ["loan_term", "payment_type", "repayment_method", "purpose", "account_status",
         "type_of_guarantee_provider", "borrowers_employment_status", "property_type", "construction_year",
         "number_months_in_arrears", "interest_rate_reset_interval"]
_DOUBLES = ["original_balance", "current_balance", "retained_amount", "payment_due", "arrears_balance",
            "primary_income", "secondary_income", "debt_to_income", "current_interest_rate",
            "original_loan_to_value", "current_loan_to_value", "valuation_amount", "current_valuation_amount",
            "debt_service_coverage_ratio"]
_ALL = ["pool_cut_off_date"] + _TEXT + _YM + _DMY + ["interest_revision_date_1"] + _INTS + _DOUBLES

_typed_cols = ",\n    ".join(
    [f"{_dmy('pool_cut_off_date')} AS pool_cut_off_date"]
    + [f"{_txt(c)} AS {c}" for c in _TEXT + ["interest_revision_date_1"]]
    + [f"{_ecb_date(c, 'ym')} AS {c}" for c in _YM]
    + [f"{_ecb_date(c, 'dmy')} AS {c}" for c in _DMY]
    + [f"{_num(c, 'INTEGER')} AS {c}" for c in _INTS if c != "number_months_in_arrears"]
    + [f"CASE WHEN ({_num('arrears_balance')}) > 5 THEN {_num('number_months_in_arrears', 'INTEGER')} END "
       f"AS number_months_in_arrears"]
    + [f"{_num(c, 'DOUBLE', c in ('original_balance', 'current_balance'))} AS {c}" for c in _DOUBLES]
    + ["etl_updated"])


def tiebreak(columns) -> str:
    """ORDER BY items that take the greatest row."""
    return ", ".join(f"{c} DESC NULLS LAST" for c in columns)


# Every row of book A's raw tape with typed columns.
TYPED_ECB_SQL = f"""
SELECT
    {_typed_cols}, etl_source_file, length(trim(pool_cut_off_date)) = 10 AS cut_off_ok
FROM ecb_tape_raw
"""

# Book A's typed tape: one row per (cut-off, part), latest load wins.
BOOK_A_TAPE_SQL = f"""
WITH typed AS ({TYPED_ECB_SQL}), kept AS (
  SELECT * FROM typed WHERE cut_off_ok AND (current_balance > 0 OR retained_amount > 0)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY pool_cut_off_date, loan_identifier
                               ORDER BY etl_updated DESC, {tiebreak(ECB_TIE_ORDER)}) AS rn
  FROM kept
)
SELECT {", ".join(_ALL)} FROM ranked WHERE rn = 1
"""

# Book B's ESMA loan records: one per (part, cut-off), latest load wins.
BOOK_B_RECORDS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY loan_identifier, cut_off
                               ORDER BY etl_updated DESC, {tiebreak(ESMA_TIE_ORDER)}) AS rn
  FROM (
    SELECT *, last_day(CAST(try_strptime(substr(etl_source_file, 42, 7), '%Y_%m') AS DATE)) AS cut_off,
           substr(etl_source_file, 38, 3) AS pool
    FROM esma_loans_raw WHERE starts_with(etl_source_file, 'ANNEX2_')))
WHERE rn = 1
"""


def esma_num(c: str, t: str = "DOUBLE") -> str:
    return f"CASE WHEN starts_with({c}, 'ND') THEN NULL ELSE TRY_CAST(trim({c}) AS {t}) END"


def with_ctes(body: str, **ctes: str) -> str:
    """Prefix a statement with named common table expressions."""
    parts = ",\n".join(f"{name} AS ({sql})" for name, sql in ctes.items())
    return f"WITH {parts}\n{body}"


def file_cut_off_sql(c: str = "etl_source_file") -> str:
    return (f"CASE WHEN starts_with({c}, 'ANNEX2_') "
            f"THEN last_day(CAST(try_strptime(substr({c}, 42, 7), '%Y_%m') AS DATE)) "
            f"WHEN regexp_matches({c}, '^[0-9]{{6}}') "
            f"THEN last_day(CAST(try_strptime(substr({c}, 1, 6), '%Y%m') AS DATE)) END")


def file_pool_sql(c: str = "etl_source_file") -> str:
    return (f"CASE WHEN starts_with({c}, 'ANNEX2_') THEN substr({c}, 38, 3) "
            f"WHEN regexp_matches({c}, '^[0-9]{{6}}') THEN substr({c}, 18, 3) END")


def iso_date_sql(c: str) -> str:
    return (f"CASE WHEN regexp_matches(trim({c}), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') "
            f"THEN TRY_CAST(trim({c}) AS DATE) END")


def round_sql(expr: str, digits: int) -> str:
    """Half-away-from-zero rounding of a double on its decimal form."""
    return f"CAST(round(CAST({expr} AS DECIMAL(38,10)), {digits}) AS DOUBLE)"
