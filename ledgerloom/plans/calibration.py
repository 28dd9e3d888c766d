"""Estimate planning assumptions from reported actuals."""

from pyspark.sql import DataFrame

from ledgerloom.functions.formulas import derive, summarize
from ledgerloom.operators.monthly import track_slice
from ledgerloom.vocabulary import ACTUAL, ENTITY_KEY


def fit_marketing_response(
    monthly: DataFrame, entity_assumptions: DataFrame, min_months: int = 12
) -> DataFrame:
    """Fit ``adds = base * (1 + alpha * ln(1 + spend / reference_spend))`` to each entity's actuals by least squares.

    An entity needs ``min_months`` observations in which both spend and adds vary; otherwise its status is ``no_fit``.
    """
    actuals = track_slice(monthly, [ACTUAL]).filter(
        "gross_logo_adds IS NOT NULL AND marketing_spend >= 0"
    )
    observations = entity_assumptions.select(*ENTITY_KEY, "reference_spend").join(
        actuals, list(ENTITY_KEY), "left"
    )
    regression_stats = summarize(
        derive(observations, exposure="log1p(marketing_spend / reference_spend)"),
        ENTITY_KEY,
        months="int(count(gross_logo_adds))",
        varies="min(marketing_spend) < max(marketing_spend) AND min(gross_logo_adds) < max(gross_logo_adds)",
        intercept="regr_intercept(gross_logo_adds, exposure)",
        slope="regr_slope(gross_logo_adds, exposure)",
        explained="regr_r2(gross_logo_adds, exposure)",
    )
    return derive(
        regression_stats, fitted=f"months >= {min_months:d} AND varies"
    ).selectExpr(
        *ENTITY_KEY,
        "months",
        "if(fitted, 'ok', 'no_fit') AS status",
        "if(fitted, intercept, NULL) AS fitted_base_adds",
        "if(fitted, try_divide(slope, intercept), NULL) AS fitted_alpha",
        "if(fitted, explained, NULL) AS r_squared",
    )
