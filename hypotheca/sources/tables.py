"""Stored input tables: one Parquet dataset per table in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "ecb_tape_raw", "esma_loans_raw", "esma_collateral_raw", "source_loan_parts",
    "source_collateral", "application_status", "persons", "insurance_sheets",
    "forbearance_register", "macro_series", "model_parameters", "ff_lookup", "forbearance_amendments",
    "bureau_notices", "forced_defaults", "pool_entities",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy access to the tables of one data folder, e.g. ``Tables(spark, d).ecb_tape_raw``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._read: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._read:
            self._read[name] = read_table(self.spark, self.data_dir, name)
        return self._read[name]


# Loads sometimes hold different rows of one part and month. The greatest row is taken, compared column by
# column in these orders, most used columns first. A job reads an order up to the last column that it needs,
# so all jobs take the same row and few read all columns.
ECB_TIE_ORDER = [
    "current_balance", "retained_amount", "borrower_identifier", "account_status", "arrears_balance", "loan_term",
    "original_balance", "primary_income", "secondary_income", "type_of_guarantee_provider", "current_loan_to_value",
    "current_valuation_amount", "property_type", "construction_year", "date_of_loan_maturity", "date_last_current",
    "date_last_in_arrears", "borrowers_employment_status", "payment_due", "current_interest_rate", "original_loan_to_value",
    "interest_revision_date_1", "loan_origination_date", "payment_type", "number_months_in_arrears", "pool_identifier",
    "interest_rate_reset_interval", "valuation_amount", "purpose", "geographic_region_list", "repayment_method",
    "debt_to_income", "debt_service_coverage_ratio", "property_identifier"]
ESMA_TIE_ORDER = [
    "etl_source_file", "current_balance", "deposit_amount", "arrears_balance", "borrower_identifier", "account_status",
    "number_months_in_arrears", "payment_type", "current_interest_rate", "date_of_loan_maturity", "original_balance",
    "pool_additional_date", "loan_origination_date", "loan_term", "loss_on_sale", "purpose", "borrowers_employment_status",
    "origination_channel", "interest_rate_reset_interval", "interest_revision_date_1", "date_last_in_arrears", "payment_due",
    "primary_income", "secondary_income", "debt_to_income", "interest_rate_type", "current_interest_rate_margin",
    "principal_payment_frequency", "income_verification_for_primary_income", "income_verification_for_secondary_income",
    "redemption_date", "cumulative_recoveries", "loan_identifier_number", "loan_identifier_part"]


def up_to_last(order: list[str], columns) -> list[str]:
    """``order`` up to the last of ``columns``."""
    return order[:max((order.index(c) + 1 for c in columns if c in order), default=0)]
