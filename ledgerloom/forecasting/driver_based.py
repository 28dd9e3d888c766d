"""Bottom-up forecasting: forecast each driver, then feed the results into the three-statement model.

The direct forecast predicts only total revenue. The driver-based forecast adds revenue by stream and the impact on
profit and cash. Both are scored on the same holdout and reconciled by inverse-error weighting.
"""

from dataclasses import replace

from pyspark.sql import DataFrame

from ledgerloom.forecasting.driver_series import Business, forecast_drivers
from ledgerloom.forecasting.ensemble import ensemble_forecast, inverse_error, wape
from ledgerloom.forecasting.members import MODELS
from ledgerloom.forecasting.series import HORIZON, get_target_history
from ledgerloom.functions.formulas import (
    null_safe_sum,
    array_sum,
    derive,
    period_end,
    record,
    summarize,
)
from ledgerloom.functions.periods import month_number
from ledgerloom.functions.timeline import Timeline
from ledgerloom.operators import statements
from ledgerloom.operators.monthly import track_slice
from ledgerloom.plans import drivers
from ledgerloom.vocabulary import (
    ACTUAL,
    BALANCE_MEASURES,
    ENTITY_KEY,
    ENTITY_MONTH_KEY,
    REVENUE_STREAMS,
)


def build_driver_assumptions(
    monthly: DataFrame, entities: DataFrame, geos: DataFrame, functions: DataFrame
) -> DataFrame:
    """Combine the three assumption tables into one row per entity, covering every geo and function in ``monthly``."""
    business = Business.reported_in(monthly)
    assumptions = statements.with_functions(
        statements.with_default_policies(entities), functions, business.functions
    )
    return drivers.with_geos(assumptions, geos, business.geos)


def forecast_driver_statements(
    monthly: DataFrame, assumptions: DataFrame, horizon: int = HORIZON
) -> DataFrame:
    """Project the three statements beyond each entity's last revenue month, with the holdout error ``driver_wape``.

    Projections roll forward from actuals. All reported capex continues to depreciate by calendar month, and capex
    already reported for a forecast month overrides the modelled amount. Each balance opens at its last reported value,
    so ``balance_check`` remains equal to the ``opening_imbalance`` of those values.
    """
    driver_forecasts = forecast_drivers(get_target_history(monthly), horizon).join(
        assumptions, list(ENTITY_KEY)
    )
    scored = derive(
        _project_operating_figures(driver_forecasts, Business.reported_in(monthly)),
        driver_wape=wape(
            "actual",
            f"({' + '.join(REVENUE_STREAMS)})",
            over="OVER (PARTITION BY entity_id)",
        ),
    )
    projections = scored.filter("phase = 'future'").join(
        _summarize_reported_financials(monthly), list(ENTITY_KEY)
    )
    # Working capital that was never reported opens at its first closing balance, so it has no cash impact that month.
    working_capital = {
        name: replace(balance, opening=f"coalesce(reported.{name}, {balance.closing})")
        for name, balance in statements.WORKING_CAPITAL.items()
        if name in BALANCE_MEASURES
    }
    rollforward = statements.cash_rollforward(
        _with_existing_assets(projections),
        ENTITY_KEY,
        **working_capital,
        depreciation=f"{statements.FIXED_ASSETS['depreciation']} + past_depreciation",
        ppe_net=replace(
            statements.FIXED_ASSETS["ppe_net"],
            opening="coalesce(reported.ppe_net, past_book_value)",
        ),
        cash=replace(
            statements.CASH_FLOW["cash"],
            opening="coalesce(reported.cash, opening_cash)",
        ),
    )
    return _with_equity(statements.income_statement(rollforward))


def driver_based_forecast(
    monthly: DataFrame, assumptions: DataFrame, horizon: int = HORIZON
) -> DataFrame:
    """Return the driver-based statements with the direct revenue forecast, their difference and a weighted blend.

    ``assumptions`` is the output of ``build_driver_assumptions`` for the same ``monthly`` data. Every entity with
    revenue history is included. ``status`` is "ok", "no_assumptions" (only the direct forecast is available) or
    "short_history" (too few months to backtest either forecast).
    """
    direct = ensemble_forecast(get_target_history(monthly), horizon=horizon).selectExpr(
        *ENTITY_MONTH_KEY,
        "step",
        "forecast AS direct_revenue",
        "lower_80",
        "upper_80",
        f"if(status = 'ok', {null_safe_sum(f'weight_{member} * wape_{member}' for member in MODELS)}, NULL) AS direct_wape",
    )
    joined = direct.join(
        assumptions.selectExpr(*ENTITY_KEY, "true AS has_terms"),
        list(ENTITY_KEY),
        "left",
    ).join(
        forecast_driver_statements(monthly, assumptions, horizon).drop("step"),
        list(ENTITY_MONTH_KEY),
        "left",
    )
    driver_score = inverse_error("driver_wape")
    direct_score = inverse_error("direct_wape")
    driver_weight = f"if(revenue IS NULL, 0, coalesce({driver_score} / ({driver_score} + {direct_score}), 1))"
    return derive(joined, driver_weight=driver_weight).selectExpr(
        *ENTITY_KEY,
        "step",
        "month_start",
        "if(revenue IS NOT NULL, 'ok', if(has_terms, 'short_history', 'no_assumptions')) AS status",
        *REVENUE_STREAMS,
        "revenue AS driver_revenue",
        "operating_income",
        "net_income",
        "cfo + cfi AS fcf",
        "cash",
        "ppe_net",
        "total_equity",
        "opening_imbalance",
        "balance_check",
        "direct_revenue",
        "revenue - direct_revenue AS gap",
        "revenue BETWEEN lower_80 AND upper_80 AS within_80_band",
        "driver_wape",
        "direct_wape",
        "driver_weight",
        "coalesce(direct_revenue + driver_weight * gap, revenue, direct_revenue) AS reconciled_revenue",
    )


def _project_operating_figures(
    driver_forecasts: DataFrame, business: Business
) -> DataFrame:
    """Compute revenue, costs and capex from driver forecasts using the planning model's formulas.

    Discontinued lines are set to zero, and lines without drivers carry forward their last reported amount. Functions
    without assumptions use their last reported pay rate.
    """
    geos = business.geos
    functions = business.functions
    formulas = (
        drivers.ads_revenue(geos)
        | drivers.DEVICE_SALES
        | drivers.payroll_exprs(functions)
    )
    modelled = {
        **{f"adsrev_{geo}": formulas[f"adsrev_{geo}"] for geo in geos},
        "cloud_revenue": "cloud_customers * cloud_arpu_annual / 12",
        "device_revenue": drivers.DEVICE_SALES["device_revenue"],
        **{
            f"comp_{code}": f"hc_{code} * coalesce(function_{code}.monthly_pay, held.pay_{code})"
            for code in functions
        },
    }
    lines = {
        name: f"if(ended.{name}, 0, coalesce({formula}, held.{name}, 0))"
        for name, formula in modelled.items()
    }
    lines |= {
        f"sbc_{code}": f"comp_{code} * coalesce(function_{code}.sbc_rate, held.sbc_rate)"
        for code in functions
    }
    lines["device_cost"] = (
        f"if(ended.device_revenue, 0, coalesce({drivers.DEVICE_SALES['device_cost']}, 0))"
    )
    inputs = derive(
        driver_forecasts,
        **{f"fx_{geo}": f"coalesce(fx_{geo}, geo_{geo}.fx_base, 1)" for geo in geos},
        new_geo_revenue="if(ended.new_geo_revenue, 0, coalesce(new_geo_revenue, 0))",
        marketing_spend="coalesce(marketing_spend, 0)",
        plan_month=f"{month_number('month_start')} - 12 * start_year",
        capex_mult="1",
    )
    return derive(
        inputs, **formulas | lines, **drivers.VARIABLE_COSTS, **drivers.CAPITAL_SPENDING
    )


def _summarize_reported_financials(monthly: DataFrame) -> DataFrame:
    """Return each entity's full capex history (``spending``) and ``reported`` balances as of its last revenue month."""
    last_revenue_month = (
        "max(if(revenue IS NULL, NULL, month_start)) OVER (PARTITION BY entity_id)"
    )
    balances = {
        balance: f"{period_end(balance)} FILTER (WHERE month_start <= origin)"
        for balance in BALANCE_MEASURES
    }
    capex_record = record(month=month_number("month_start"), amount="capex")
    return summarize(
        derive(track_slice(monthly, [ACTUAL]), origin=last_revenue_month),
        ENTITY_KEY,
        reported=record(**balances),
        spending=f"sort_array(collect_list({capex_record}) FILTER (WHERE capex IS NOT NULL))",
    )


def _with_existing_assets(projections: DataFrame) -> DataFrame:
    """Add ``past_depreciation`` and the opening ``past_book_value`` for assets acquired before the forecast period."""
    with_capex = derive(
        derive(projections, this_month=month_number("month_start")),
        owned="filter(spending, bought -> bought.month <= this_month - step)",
        capex="coalesce(get(filter(spending, bought -> bought.month = this_month), 0).amount, capex)",
    )
    cost_basis = array_sum(
        "filter(owned, bought -> bought.month > this_month - useful_life_months).amount"
    )
    remaining_life_ratio = (
        "greatest(1 - (this_month - step + 1 - bought.month) / useful_life_months, 0)"
    )
    book_value = array_sum(
        f"transform(owned, bought -> bought.amount * {remaining_life_ratio})"
    )
    with_assets = derive(
        with_capex,
        past_depreciation=f"{cost_basis} / useful_life_months",
        past_book_value=book_value,
    )
    return with_assets.drop("spending", "owned")


def _with_equity(projections: DataFrame) -> DataFrame:
    """Add equity and balance sheet totals. Opening equity defaults to opening net assets if it was never reported."""
    timeline = Timeline(ENTITY_KEY)
    net_assets = """prior_cash + accounts_receivable - receivable_change + ppe_net - capex + depreciation + other_assets
        - (accounts_payable - payable_change) - (deferred_revenue - deferred_change)"""
    equity_inputs = derive(
        derive(
            projections, other_assets="coalesce(reported.other_assets, other_assets)"
        ),
        opening_net_assets=timeline.so_far(f"first({net_assets})"),
        earned=timeline.so_far("sum(net_income + sbc)"),
    )
    reported_equity = (
        "reported.total_equity, reported.paid_in_capital + reported.retained_earnings"
    )
    return derive(
        equity_inputs,
        **statements.BALANCE_TOTALS,
        opening_equity=f"coalesce({reported_equity}, opening_net_assets)",
        opening_imbalance="opening_net_assets - opening_equity",
        total_equity="opening_equity + earned",
        balance_check=statements.BALANCE_CHECK,
    )
