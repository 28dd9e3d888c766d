"""Scenario parameter tables and helpers to cross join them with entities."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.sources.schemas import INPUT_SCHEMAS
from ledgerloom.sources.tables import create_literal_table
from ledgerloom.vocabulary import BASE_PLAN, FUNCTIONS, SCENARIO_LABELS

# Default scenario parameters, which leave the plan unchanged.
NEUTRAL_PARAMS = {
    "macro_index": 1.0,
    "marketing_spend_mult": 1.0,
    "capex_mult": 1.0,
    "arpu_shock": 0.0,
    "churn_add": 0.0,
    "headcount_freeze": False,
    "product_launch": False,
    "new_geo": False,
    "new_geo_ramp_months": 18,
}

# Parameter overrides by scenario: a starter library for groups that have not defined their own.
STANDARD_SCENARIOS = {
    "bull": {
        "macro_index": 1.05,
        "marketing_spend_mult": 1.10,
        "arpu_shock": 0.02,
        "product_launch": True,
    },
    "bear": {
        "macro_index": 0.90,
        "marketing_spend_mult": 0.80,
        "capex_mult": 0.85,
        "arpu_shock": -0.03,
        "churn_add": 0.008,
    },
    "hiring_freeze": {"headcount_freeze": True},
    "eng_surge": {
        "headcount_growth_mult": [
            {"function_code": code, "factor": 1.20}
            for code in ("engineering", "research")
        ]
    },
    "intl_expansion": {
        "marketing_spend_mult": 1.15,
        "capex_mult": 1.10,
        "new_geo": True,
    },
    "marketing_cut": {"marketing_spend_mult": 0.70},
    "recession": {
        "macro_index": 0.92,
        "marketing_spend_mult": 0.85,
        "arpu_shock": -0.03,
        "churn_add": 0.006,
    },
    "product_launch": {
        "marketing_spend_mult": 1.25,
        "capex_mult": 1.20,
        "product_launch": True,
    },
}


def create_scenario_library(spark: SparkSession, rows: Sequence[Mapping]) -> DataFrame:
    """Create a scenario library from dictionaries with a ``scenario`` key and optional parameters."""
    schema = INPUT_SCHEMAS["scenario_library"]
    unknown_params = sorted({param for row in rows for param in row} - schema.keys())
    if unknown_params:
        raise ValueError(f"Unknown scenario knobs: {', '.join(unknown_params)}")
    return create_literal_table(spark, schema, rows)


def create_standard_library(spark: SparkSession) -> DataFrame:
    """Create a scenario library from ``STANDARD_SCENARIOS``."""
    rows = [
        {
            "scenario": code,
            "sort_order": order,
            "scenario_label": code.replace("_", " ").capitalize(),
            **params,
        }
        for order, (code, params) in enumerate(STANDARD_SCENARIOS.items(), start=1)
    ]
    return create_scenario_library(spark, rows)


def with_base_plan(scenario_library: DataFrame) -> DataFrame:
    """Append the base plan, which has no parameter overrides, to the scenario library."""
    base_row = {"scenario": BASE_PLAN, "scenario_label": SCENARIO_LABELS[BASE_PLAN]}
    return scenario_library.unionByName(
        create_scenario_library(scenario_library.sparkSession, [base_row])
    )


def resolve_params(scenarios: DataFrame, *extra_columns: str) -> DataFrame:
    """Fill null parameters with neutral defaults and add a ``mult_`` hiring multiplier column per business function."""
    factor_template = "get(filter(headcount_growth_mult, listed -> listed.function_code = '{}'), 0).factor"
    multipliers = (
        f"coalesce({factor_template.format(function)}, 1) AS mult_{function}"
        for function in FUNCTIONS
    )
    return scenarios.fillna(NEUTRAL_PARAMS).selectExpr(
        "scenario", "scenario_label", *NEUTRAL_PARAMS, *multipliers, *extra_columns
    )


def cross_join_entities(entities: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Cross join entities with scenario rows. Spark automatically broadcasts a small scenario library."""
    return entities.crossJoin(scenarios)


def expand_scenarios(entities: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Return one row per entity and scenario, with resolved scenario parameters."""
    return cross_join_entities(entities, resolve_params(scenarios))
