"""The operating model: formulas that project each driver from monthly rows containing their assumptions.

Apply one group with ``derive(months, **MARKET_RAMP)``, or all of them with ``project_drivers``. Each geo and function
has its own columns (null if the entity lacks it), so members need no join or aggregation and the arithmetic supports
code generation. Constant growth uses a closed form, and customers are rolled forward while the month spine is built,
so each month can then be computed independently.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from ledgerloom.functions.formulas import null_safe_sum, derive, record, summarize
from ledgerloom.functions.scan import Balance, scan_packed
from ledgerloom.operators.statements import allocated_pay_exprs
from ledgerloom.plans.adjustments import PLANNED_MONTH, adjustment_factor_expr
from ledgerloom.plans.growth import constant_growth_expr
from ledgerloom.vocabulary import (
    ENTITY_KEY,
    FUNCTIONS,
    GEOS,
    PLAN_MONTHS,
    REVENUE_STREAMS,
)

# Maps the start month column of each venture (product launch or new market) to the parameter that enables it.
VENTURE_START_COLUMNS = {"launch_month": "product_launch", "new_geo_month": "new_geo"}
# Default venture start months and sizes. An entity assumption column with the same name overrides each size.
VENTURE_DEFAULTS = {
    **dict.fromkeys(VENTURE_START_COLUMNS, 0),
    "launch_uplift": 0.18,
    "launch_ramp_months": 12,
    "new_geo_full_mau": 95.0,
    "new_geo_arpu": 2.4,
}


def price_rate(base_rate: str) -> str:
    """Return SQL for the annual price growth rate: the base rate plus the scenario's ARPU shock."""
    return f"{base_rate} + arpu_shock"


def hiring_rate(base_rate: str, multiplier: str) -> str:
    """Return SQL for annual headcount growth. A freeze zeroes the rate (not headcount) and a multiplier scales it."""
    return f"if(headcount_freeze, 0, {base_rate} * {multiplier})"


def ads_revenue(geos: Sequence[str]) -> dict[str, str]:
    """Return formulas for each geo's ad revenue from MAU, ARPU and FX, plus the totals across ``geos``."""
    return {
        **{
            f"adsrev_{geo}": f"mau_{geo} * arpu_{geo} * fx_{geo} * (1e6 / 12)"
            for geo in geos
        },
        "total_mau_m": null_safe_sum(f"mau_{geo}" for geo in geos),
        "ads_revenue": null_safe_sum(f"adsrev_{geo}" for geo in geos),
    }


def payroll_exprs(functions: Sequence[str]) -> dict[str, str]:
    """Return formulas for each function's cash and stock-based compensation, plus the totals across ``functions``."""
    return {
        **{
            f"comp_{code}": f"hc_{code} * function_{code}.monthly_pay"
            for code in functions
        },
        **{
            f"sbc_{code}": f"comp_{code} * function_{code}.sbc_rate"
            for code in functions
        },
        "comp_unassigned": "0D",
        "headcount_total": null_safe_sum(f"hc_{code}" for code in functions),
        "sbc": null_safe_sum(f"sbc_{code}" for code in functions),
        **allocated_pay_exprs(functions),
    }


def _usage_exprs(geo: str) -> dict[str, str]:
    """Return the MAU, ARPU and FX formulas for one geo. ARPU includes seasonality and demand factors."""
    list_price = f"geo_{geo}.start_arpu * price_index_{geo}"
    return {
        f"mau_{geo}": constant_growth_expr(
            f"geo_{geo}.start_mau", f"geo_{geo}.mau_growth", 12
        ),
        f"arpu_{geo}": f"{list_price} * {adjustment_factor_expr('demand_miss', geo)} * season * macro_index",
        f"fx_{geo}": f"geo_{geo}.fx_base * {adjustment_factor_expr('fx_shock', geo)}",
    }


def _headcount_expr(code: str) -> str:
    return f"function_{code}.start_headcount * staff_index_{code} * {adjustment_factor_expr('hiring_overrun', code)}"


def _growth_index_exprs(yearly_rates: Mapping[str, str]) -> dict[str, str]:
    return {
        index: constant_growth_expr("1", rate, 12)
        for index, rate in yearly_rates.items()
    }


# Annual growth rate of each index that depends on scenario parameters.
PRICE_RATES = {
    f"price_index_{geo}": price_rate(f"geo_{geo}.arpu_growth") for geo in GEOS
}
STAFF_RATES = {
    f"staff_index_{code}": hiring_rate(
        f"function_{code}.headcount_growth", f"mult_{code}"
    )
    for code in FUNCTIONS
}
SCENARIO_GROWTH_RATES = PRICE_RATES | STAFF_RATES

USAGE = {name: formula for geo in GEOS for name, formula in _usage_exprs(geo).items()}
HEADCOUNTS = {f"hc_{code}": _headcount_expr(code) for code in FUNCTIONS}
USAGE_REVENUE = _growth_index_exprs(PRICE_RATES) | USAGE | ads_revenue(GEOS)
HEADCOUNT_PLAN = (
    _growth_index_exprs(STAFF_RATES) | HEADCOUNTS | payroll_exprs(FUNCTIONS)
)

# Unlike the other drivers, spend has no growth applied in month 0. Customer acquisition has diminishing returns.
MARKETING_RESPONSE = {
    "marketing_spend": "start_marketing * pow(1 + marketing_growth, plan_month) * marketing_spend_mult",
    "response": "1 + response_alpha * ln(1 + marketing_spend / reference_spend)",
    "gross_logo_adds": "base_adds * response * macro_index",
}

# Scan formulas for ``build_month_spine``. Churn applies to opening customers before new customers are added.
CUSTOMER_ROLLFORWARD = {
    **MARKETING_RESPONSE,
    "churn_rate": "base_churn + churn_add",
    "opening_customers": "prior_cloud_customers",
    "churned": "opening_customers * churn_rate",
    "cloud_customers": Balance(
        "start_customers", "opening_customers * (1 - churn_rate) + gross_logo_adds"
    ),
}

# A launch ramps up to its full uplift. ``macro_index`` applies both here and upstream, to customer acquisition.
SUBSCRIPTION_REVENUE = {
    "cloud_arpu_annual": constant_growth_expr("start_cloud_arpu", "net_expansion"),
    "launch_factor": (
        "if(product_launch, 1 + launch_uplift * least((plan_month - launch_month) / launch_ramp_months, 1), 1)"
    ),
    "cloud_revenue": (
        f"cloud_customers * cloud_arpu_annual / 12 * macro_index * {adjustment_factor_expr('cloud_upside')} * launch_factor"
    ),
}

# A new market ramps up to its full MAU (in millions) at a fixed annual ARPU.
MARKET_RAMP = {
    "ramp": "if(new_geo, least((plan_month - new_geo_month) / new_geo_ramp_months, 1), 0)",
    "new_geo_mau": "new_geo_full_mau * ramp",
    "new_geo_revenue": "new_geo_mau * 1e6 * new_geo_arpu * season / 12",
}

# Devices have a fixed price and a declining unit cost. Scenario parameters do not affect them.
DEVICE_SALES = {
    "unit_cost": constant_growth_expr("start_unit_cost", "-unit_cost_decline"),
    "device_revenue": "device_units * unit_price",
    "device_cost": "device_units * unit_cost",
    "device_margin": "try_divide(device_revenue - device_cost, device_revenue)",
}
UNIT_ECONOMICS = {
    "device_units": constant_growth_expr("start_units", "unit_growth"),
    **DEVICE_SALES,
}

# Compute is priced per million units. New markets and devices do not incur these costs.
VARIABLE_COSTS = {
    "compute_units": "1e6 * (total_mau_m * compute_per_user + cloud_revenue * compute_per_dollar)",
    "infra_unit_cost": constant_growth_expr("start_infra_cost", "-infra_cost_decline"),
    "infra_cost": "compute_units * infra_unit_cost / 1e6",
    "content_cost": "(ads_revenue + cloud_revenue) * content_pct",
}
CAPITAL_SPENDING = {
    "capex": f"({' + '.join(REVENUE_STREAMS)}) * capex_pct * capex_mult"
}


def with_geos(
    entities: DataFrame, geo_assumptions: DataFrame, codes: Sequence[str] = GEOS
) -> DataFrame:
    """Add a ``geo_<geo>`` struct per geo with its opening MAU and ARPU, their growth rates and its FX index."""
    struct_expr = (
        "first(struct(start_mau, start_arpu, mau_growth, arpu_growth, fx_base))"
    )
    pivot_exprs = {
        f"geo_{geo}": f"{struct_expr} FILTER (WHERE geo = '{geo}')" for geo in codes
    }
    return entities.join(
        summarize(geo_assumptions, ENTITY_KEY, **pivot_exprs), list(ENTITY_KEY), "left"
    )


def build_month_spine(
    df: DataFrame, months: int = PLAN_MONTHS, /, **figures: Balance | str
) -> DataFrame:
    """Expand each row to one per ``plan_month`` from January of its start year, with ``month_start`` and ``season``.

    Any ``figures`` are computed as in ``scan``, before the month array is exploded.
    """
    if months < 1:
        raise ValueError(f"A plan needs at least one month, got {months}")
    packed = derive(
        df, spine=f"transform(sequence(0, {months - 1}), t -> {record(plan_month='t')})"
    )
    return with_calendar(scan_packed(packed, "spine", **figures))


def with_calendar(months: DataFrame) -> DataFrame:
    """Add the ``month_start`` and the ``season`` factor of each ``plan_month``."""
    return derive(
        months,
        month_start=PLANNED_MONTH,
        season="coalesce(get(seasonality, plan_month % 12), 1)",
    )


def apply_shock_factors(
    formulas: Mapping[str, Balance | str], factors: Mapping[str, str]
) -> dict[str, Balance | str]:
    """Multiply each formula by its shock factor, if any. Shocks propagate to dependent formulas."""
    return {
        name: f"({formula}) * ({factors[name]})" if name in factors else formula
        for name, formula in formulas.items()
    }


def with_shocked_columns(
    months: DataFrame, formulas: Mapping[str, str], shocks: Mapping[str, str]
) -> DataFrame:
    """Add the ``formulas`` as columns with ``shocks`` applied. Factors are computed first so they can span months."""
    factor_cols = {name: f"{name}_factor" for name in shocks if name in formulas}
    return derive(
        derive(months, **{factor_cols[name]: shocks[name] for name in factor_cols}),
        **apply_shock_factors(formulas, factor_cols),
    )


def project_drivers(
    months: DataFrame, shocks: Mapping[str, str] | None = None
) -> DataFrame:
    """Add the remaining drivers and all statement inputs to monthly rows that already have customer counts.

    ``shocks`` maps any of those columns to a multiplier expression. Existing ``SCENARIO_GROWTH_RATES`` index columns
    are preserved.
    """
    revenue_formulas = (
        USAGE_REVENUE | MARKET_RAMP | UNIT_ECONOMICS | SUBSCRIPTION_REVENUE
    )
    formulas = revenue_formulas | HEADCOUNT_PLAN | VARIABLE_COSTS | CAPITAL_SPENDING
    formulas = {
        name: formula
        for name, formula in formulas.items()
        if name not in months.columns
    }
    return with_shocked_columns(months, formulas, shocks or {})
