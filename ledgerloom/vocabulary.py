"""Shared constants for scenarios, key columns, dimension members and measures.

An *entity* is a company. A *track* is one scenario of one entity: its actuals, its base plan or a what-if.
"""

import re

ACTUAL = "actual"
BASE_PLAN = "base_plan"
SCENARIO_LABELS = {BASE_PLAN: "Base Plan", ACTUAL: "Reported actuals"}

# Projection horizon, in months.
PLAN_MONTHS = 36

# Key columns for each table grain.
ENTITY_KEY = ("entity_id",)
ENTITY_MONTH_KEY = (*ENTITY_KEY, "month_start")
ENTITY_QUARTER_KEY = (*ENTITY_KEY, "quarter")
ENTITY_SCENARIO_KEY = (*ENTITY_KEY, "scenario")
SCENARIO_MONTH_KEY = (*ENTITY_SCENARIO_KEY, "month_start")
SCENARIO_QUARTER_KEY = (*ENTITY_SCENARIO_KEY, "quarter")

# Dimension members in declared order, and their column prefixes in the wide monthly table.
GEOS = ("na", "eu", "apac", "latam", "row")
GEO_PREFIXES = ("mau", "arpu", "fx", "adsrev")
FUNCTIONS = ("engineering", "research", "sales_marketing", "g_and_a", "operations")
FUNCTION_PREFIXES = ("hc", "comp")
# Matches any <prefix>_<member> column, including members not declared above.
MEMBER_COLUMN_PATTERN = re.compile(
    rf"(?P<prefix>{'|'.join(GEO_PREFIXES + FUNCTION_PREFIXES)})_(?P<member>\w+)",
    re.ASCII,
)

# Measures in the wide monthly table, grouped by financial statement.
REVENUE_STREAMS = ("ads_revenue", "cloud_revenue", "new_geo_revenue", "device_revenue")
REVENUE_MEASURES = (*REVENUE_STREAMS, "revenue", "platform_revenue", "frontier_revenue")
DRIVER_MEASURES = (
    "total_mau_m",
    "cloud_customers",
    "cloud_arpu_annual",
    "device_units",
    "marketing_spend",
    "gross_logo_adds",
    "churn_rate",
    "compute_units",
    "infra_unit_cost",
)
PL_MEASURES = (
    "cogs",
    "gross_profit",
    "rnd_expense",
    "snm_expense",
    "gna_expense",
    "opex",
    "operating_income",
    "sbc",
    "interest_income",
    "tax",
    "net_income",
    "platform_operating_income",
    "frontier_operating_income",
    "depreciation",
    "capex",
)
BALANCE_MEASURES = (
    "cash",
    "accounts_receivable",
    "accounts_payable",
    "deferred_revenue",
    "ppe_net",
    "other_assets",
    "total_assets",
    "total_liabilities",
    "retained_earnings",
    "paid_in_capital",
    "total_equity",
)
CASH_FLOW_MEASURES = ("cfo", "cfi", "cff", "net_change_in_cash")
FUNCTION_MEASURES = tuple(
    f"{prefix}_{function}" for prefix in FUNCTION_PREFIXES for function in FUNCTIONS
)
GEO_MEASURES = tuple(f"{prefix}_{geo}" for geo in GEOS for prefix in GEO_PREFIXES)
MEASURES = (
    *REVENUE_MEASURES,
    *DRIVER_MEASURES,
    *PL_MEASURES,
    "headcount_total",
    *FUNCTION_MEASURES,
    *BALANCE_MEASURES,
    *CASH_FLOW_MEASURES,
    *GEO_MEASURES,
)

# Income statement line items that shared costs are allocated to.
COST_LINES = ("cogs", "rnd_expense", "snm_expense", "gna_expense")
