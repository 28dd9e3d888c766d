"""Input table schemas, declared as mappings of column name to Spark SQL type."""

from collections.abc import Mapping

from ledgerloom.vocabulary import MEASURES


def double_columns(*names: str) -> dict[str, str]:
    """Declare each of the named columns as a double."""
    return dict.fromkeys(names, "double")


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a schema mapping to a DDL string for ``DataFrameReader.schema``."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())


INPUT_SCHEMAS = {
    "monthly_financials": {
        "submission_id": "bigint",
        "entity_id": "bigint",
        "scenario": "string",
        "month_start": "date",
        "loaded_at": "timestamp",
        "run_mode": "string",
        **double_columns(*MEASURES),
        "event_notes": "string",
    },
    "ledger_entries": {
        "entry_id": "bigint",
        "entity_id": "bigint",
        "posting_date": "date",
        "recorded_at": "timestamp",
        "account_code": "string",
        "geo": "string",
        "function_code": "string",
        "customer_id": "bigint",
        "amount": "decimal(18,2)",
        "memo": "string",
    },
    "entity_assumptions": {
        "entity_id": "bigint",
        "entity_name": "string",
        "start_year": "int",
        "seasonality": "array<double>",
        **double_columns(
            "start_customers",
            "start_cloud_arpu",
            "base_adds",
            "base_churn",
            "net_expansion",
        ),
        **double_columns(
            "start_marketing", "marketing_growth", "response_alpha", "reference_spend"
        ),
        **double_columns(
            "start_units",
            "unit_growth",
            "unit_price",
            "start_unit_cost",
            "unit_cost_decline",
        ),
        **double_columns(
            "start_infra_cost",
            "infra_cost_decline",
            "compute_per_user",
            "compute_per_dollar",
        ),
        **double_columns("content_pct", "capex_pct", "opening_cash", "other_assets"),
        "useful_life_months": "int",
        **double_columns(
            "dep_cogs_share",
            "dso_days",
            "dpo_days",
            "deferred_pct",
            "tax_rate",
            "interest_rate",
        ),
    },
    "geo_assumptions": {
        "entity_id": "bigint",
        "geo": "string",
        **double_columns(
            "start_mau", "start_arpu", "mau_growth", "arpu_growth", "fx_base"
        ),
    },
    "function_assumptions": {
        "entity_id": "bigint",
        "function_code": "string",
        **double_columns(
            "start_headcount", "headcount_growth", "annual_pay", "sbc_rate"
        ),
        "allocation": "array<struct<pl_line: string, fraction: double>>",
    },
    "scenario_library": {
        "scenario": "string",
        "sort_order": "int",
        "scenario_label": "string",
        **double_columns(
            "macro_index",
            "marketing_spend_mult",
            "capex_mult",
            "arpu_shock",
            "churn_add",
        ),
        "headcount_freeze": "boolean",
        "product_launch": "boolean",
        "new_geo": "boolean",
        "new_geo_ramp_months": "int",
        "headcount_growth_mult": "array<struct<function_code: string, factor: double>>",
    },
    "plan_adjustments": {
        "adjustment_id": "bigint",
        "entity_id": "bigint",
        "plan_month": "int",
        "kind": "string",
        "member_code": "string",
        "magnitude": "double",
        "note": "string",
    },
    "finance_questions": {
        "question_id": "bigint",
        "entity_id": "bigint",
        "asked_at": "timestamp",
        "fiscal_quarter": "string",
        "question": "string",
    },
    "forecast_requests": {
        "request_id": "bigint",
        "entity_id": "bigint",
        "requested_at": "timestamp",
        "scenario": "string",
        "measure_name": "string",
        "horizon": "int",
    },
    "code_lists": {
        "code": "string",
        "list_name": "string",
        "sort_order": "int",
        "group_name": "string",
    },
}
