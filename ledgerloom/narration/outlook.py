"""Build and format each entity's revenue outlook for answers and board reports."""

from pyspark.sql import DataFrame

from ledgerloom.forecasting.ensemble import ensemble_forecast
from ledgerloom.forecasting.members import MODELS
from ledgerloom.forecasting.series import get_target_history
from ledgerloom.functions.formatting import render_each
from ledgerloom.functions.formulas import array_expr, quoted, record, summarize
from ledgerloom.functions.periods import month_label
from ledgerloom.vocabulary import ENTITY_KEY


def revenue_outlook(
    monthly: DataFrame, forecasts: DataFrame | None = None
) -> DataFrame:
    """Return one row per forecast entity with an ``outlook`` struct of ``start``, ``months`` and scored ``members``.

    Models are fitted on ``monthly`` only if no precomputed ``forecasts`` are given.
    """
    forecasts = (
        ensemble_forecast(get_target_history(monthly))
        if forecasts is None
        else forecasts
    )
    month = record(month=month_label("month_start"), forecast="forecast")
    members = array_expr(
        record(
            member=quoted(model),
            weight=f"max(weight_{model})",
            wape=f"max(wape_{model})",
        )
        for model in MODELS
    )
    outlook = record(
        start="min(month_start)",
        months=f"sort_array(collect_list({month}))",
        members=f"filter({members}, item -> item.weight IS NOT NULL)",
    )
    return summarize(forecasts.filter("status = 'ok'"), ENTITY_KEY, outlook=outlook)


def months_text(outlook_col: str, separator: str) -> str:
    """Return a SQL expression that formats each monthly forecast, e.g. ``2026-01: $1.25B``."""
    return render_each(
        f"{outlook_col}.months", "{item.month}: {item.forecast:billions}", separator
    )


def weights_text(outlook_col: str) -> str:
    """Return a SQL expression that formats the ensemble weights, e.g. ``arima 19%, seasonal 81%``."""
    return render_each(
        f"{outlook_col}.members", "{item.member} {item.weight:whole_percent}", ", "
    )
