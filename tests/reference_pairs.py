"""Jobs paired with the reference SQL that states their result."""

from hypotheca.plans import arrears, book_a_history, controls, exposure, ifrs9, macro, portfolio, provisions, quality, registers, reports, source, tapes
from hypotheca.streaming import esma_ingest

PAIRS = {
    "tape_load_audit": (tapes.tape_load_audit_job, tapes.TAPE_LOAD_AUDIT_SQL),
    "book_a_history": (book_a_history.book_a_history_build_job, book_a_history.BOOK_A_HISTORY_SQL),
    "largest_borrowers": (portfolio.largest_borrowers_job, portfolio.LARGEST_BORROWERS_SQL),
    "vintage_default_curves": (portfolio.vintage_default_curves_job, portfolio.VINTAGE_DEFAULT_CURVES_SQL),
    "restatements": (portfolio.restatement_report_job, portfolio.RESTATEMENT_SQL),
    "contractual_cash_flows": (portfolio.contractual_cash_flows_job, portfolio.CONTRACTUAL_CASH_FLOWS_SQL),
    "book_a_esma_tape": (tapes.book_a_esma_tape_load_job, tapes.BOOK_A_ESMA_TAPE_SQL),
    "provision_movement_by_stage": (provisions.provision_movement_by_stage_job, provisions.PROVISION_MOVEMENT_BY_STAGE_SQL),
    "provision_history": (provisions.provision_history_build_job, provisions.PROVISION_HISTORY_SQL),
    "rating_backtest": (provisions.rating_backtest_job, provisions.RATING_BACKTEST_SQL),
    "bureau_notice_control": (source.bureau_notice_control_job, source.BUREAU_NOTICE_CONTROL_SQL),
    "exposure_rollforward": (quality.exposure_rollforward_job, quality.EXPOSURE_ROLLFORWARD_SQL),
    "forbearance_amendments_apply": (registers.forbearance_amendments_apply_job, registers.AMENDED_REGISTER_SQL),
    "book_a_tape_load": (tapes.book_a_tape_load_job, tapes.BOOK_A_TAPE_SQL),
    "active_exposures": (tapes.active_exposures_job, tapes.ACTIVE_EXPOSURES_SQL),
    "arrears_lags": (tapes.arrears_lags_job, tapes.ARREARS_LAGS_SQL),
    "file_period_parse": (tapes.file_period_parse_job, tapes.FILE_PERIOD_PARSE_SQL),
    "macro_fill_latest": (macro.macro_fill_latest_job, macro.MACRO_FILL_LATEST_SQL),
    "macro_scenario_refresh": (macro.macro_scenario_refresh_job, macro.MACRO_SCENARIO_REFRESH_SQL),
    "macro_factors": (macro.macro_factors_job, macro.MACRO_FACTORS_SQL),
    "macro_triggers": (macro.macro_triggers_job, macro.MACRO_TRIGGERS_SQL),
    "macro_breaches": (macro.macro_breaches_job, macro.MACRO_BREACHES_SQL),
    "esma_code_translation": (tapes.esma_code_translation_job, tapes.ESMA_CODE_TRANSLATION_SQL),
    "initial_recognition": (ifrs9.initial_recognition_job, ifrs9.INITIAL_RECOGNITION_SQL),
    "backfill_rate": (ifrs9.backfill_rate_job, ifrs9.BACKFILL_RATE_SQL),
    "master_scale": (ifrs9.master_scale_job, ifrs9.MASTER_SCALE_SQL),
    "insurance_register_load": (ifrs9.insurance_register_load_job, ifrs9.INSURANCE_REGISTER_LOAD_SQL),
    "forbearance_as_of": (ifrs9.forbearance_as_of_job, ifrs9.FORBEARANCE_AS_OF_SQL),
    "latest_application_status": (source.latest_application_status_job, source.LATEST_APPLICATION_STATUS_SQL),
    "source_tape_rebuild": (source.source_tape_rebuild_job, source.SOURCE_TAPE_REBUILD_SQL),
    "consumer_share": (source.consumer_share_job, source.CONSUMER_SHARE_SQL),
    "valuation_type_control": (source.valuation_type_control_job, source.VALUATION_TYPE_CONTROL_SQL),
    "bridge_loans": (source.bridge_loans_job, source.BRIDGE_LOANS_SQL),
    "code_domain": (quality.code_domain_job, quality.CODE_DOMAIN_SQL),
    "duplicate_keys": (quality.duplicate_keys_job, quality.DUPLICATE_KEYS_SQL),
    "negative_balances": (quality.negative_balances_job, quality.NEGATIVE_BALANCES_SQL),
    "realised_losses": (quality.realised_losses_job, quality.REALISED_LOSSES_SQL),
    "exposure_features": (exposure.exposure_features_job, exposure.EXPOSURE_FEATURES_SQL),
    "energy_label_from_property": (exposure.energy_label_from_property_job, exposure.ENERGY_LABEL_FROM_PROPERTY_SQL),
    "borrower_totals": (exposure.borrower_totals_job, exposure.BORROWER_TOTALS_SQL),
    "risk_weighted_assets": (exposure.risk_weighted_assets_job, exposure.RISK_WEIGHTED_ASSETS_SQL),
    "exposure_by_risk_class": (exposure.exposure_by_risk_class_job, exposure.EXPOSURE_BY_RISK_CLASS_SQL),
    "new_loans": (exposure.new_loans_job, exposure.NEW_LOANS_SQL),
    "multi_property_borrowers": (controls.multi_property_borrowers_job, controls.MULTI_PROPERTY_BORROWERS_SQL),
    "nationality_control": (controls.nationality_control_job, controls.NATIONALITY_CONTROL_SQL),
    "reconcile_keys": (source.reconcile_keys_job, source.RECONCILE_KEYS_SQL),
    "value_breaks": (source.value_breaks_job, source.VALUE_BREAKS_SQL),
    "collateral_country_control": (source.collateral_country_control_job, source.COLLATERAL_COUNTRY_CONTROL_SQL),
    "gross_net_balances": (quality.gross_net_balances_job, quality.GROSS_NET_BALANCES_SQL),
    "esma_tape_assembly": (tapes.esma_tape_assembly_job, tapes.ESMA_TAPE_ASSEMBLY_SQL),
    "purchase_summary": (quality.purchase_summary_job, quality.PURCHASE_SUMMARY_SQL),
    "control_totals": (quality.control_totals_job, quality.CONTROL_TOTALS_SQL),
    "volume_development": (exposure.volume_development_job, exposure.VOLUME_DEVELOPMENT_SQL),
    "loan_to_income": (exposure.loan_to_income_job, exposure.LOAN_TO_INCOME_SQL),
    "ifrs9_stage": (ifrs9.ifrs9_stage_job, ifrs9.IFRS9_STAGE_SQL),
    "ifrs9_stage_with_reason": (ifrs9.ifrs9_stage_with_reason_job, ifrs9.IFRS9_STAGE_WITH_REASON_SQL),
    "point_ecl": (ifrs9.point_ecl_job, ifrs9.POINT_ECL_SQL),
    "lifetime_ecl": (ifrs9.lifetime_ecl_job, ifrs9.LIFETIME_ECL_SQL),
    "ecl_by_stage": (ifrs9.ecl_by_stage_job, ifrs9.ECL_BY_STAGE_SQL),
    "stage_group_summary": (ifrs9.stage_group_summary_job, ifrs9.STAGE_GROUP_SUMMARY_SQL),
    "coverage_ratio": (ifrs9.coverage_ratio_job, ifrs9.COVERAGE_RATIO_SQL),
    "ecl_movement": (ifrs9.ecl_movement_job, ifrs9.ECL_MOVEMENT_SQL),
    "ecl_vs_peak": (ifrs9.ecl_vs_peak_job, ifrs9.ECL_VS_PEAK_SQL),
    "stage_changes": (ifrs9.stage_changes_job, ifrs9.STAGE_CHANGES_SQL),
    "uninsured_stage_impact": (ifrs9.uninsured_stage_impact_job, ifrs9.UNINSURED_STAGE_IMPACT_SQL),
    "reconcile_fields": (source.reconcile_fields_job, source.RECONCILE_FIELDS_SQL),
    "unmatched_rows": (source.unmatched_rows_job, source.UNMATCHED_ROWS_SQL),
    "pool_composition_report": (source.pool_composition_report_job, source.POOL_COMPOSITION_REPORT_SQL),
    "bridge_over_value": (source.bridge_over_value_job, source.BRIDGE_OVER_VALUE_SQL),
    "valuation_evidence": (source.valuation_evidence_job, source.VALUATION_EVIDENCE_SQL),
    "over_first_valuation": (source.over_first_valuation_job, source.OVER_FIRST_VALUATION_SQL),
    "compare_feeds": (quality.compare_feeds_job, quality.COMPARE_FEEDS_SQL),
    "attach_source_balance": (quality.attach_source_balance_job, quality.ATTACH_SOURCE_BALANCE_SQL),
    "new_defaults": (arrears.new_defaults_job, arrears.NEW_DEFAULTS_SQL),
    "interest_only_share": (controls.interest_only_share_job, controls.INTEREST_ONLY_SHARE_SQL),
    "bullet_over_value": (controls.bullet_over_value_job, controls.BULLET_OVER_VALUE_SQL),
    "energy_label_from_register": (controls.energy_label_from_register_job, controls.ENERGY_LABEL_FROM_REGISTER_SQL),
    "affordability": (exposure.affordability_job, exposure.AFFORDABILITY_SQL),
    "risk_bands": (exposure.risk_bands_job, exposure.RISK_BANDS_SQL),
    "arrears_history": (arrears.arrears_history_job, arrears.ARREARS_HISTORY_SQL),
    "default_dates": (arrears.default_dates_job, arrears.DEFAULT_DATES_SQL),
    "arrears_incidence": (arrears.arrears_incidence_job, arrears.ARREARS_INCIDENCE_SQL),
    "trailing_defaults": (arrears.trailing_defaults_job, arrears.TRAILING_DEFAULTS_SQL),
    "forbearance_candidates": (arrears.forbearance_candidates_job, arrears.FORBEARANCE_CANDIDATES_SQL),
    "arrears_stats": (reports.arrears_stats_job, reports.ARREARS_STATS_SQL),
    "energy_cohort_outcomes": (reports.energy_cohort_outcomes_job, reports.ENERGY_COHORT_OUTCOMES_SQL),
    "loan_history": (exposure.loan_history_job, exposure.LOAN_HISTORY_SQL),
    "esma_file_stream_ingest": (esma_ingest.esma_file_stream_ingest_job, esma_ingest.ESMA_FILE_STREAM_INGEST_SQL),
}
