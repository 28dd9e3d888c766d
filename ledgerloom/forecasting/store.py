"""Incremental refresh of revenue forecasts, persisted between runs with a fingerprint of their training inputs.

Fitting is by far the most expensive step of a forecast. A series with an unchanged fingerprint would produce the same
forecast, so only new and changed series are fitted.
"""

from pyspark.sql import DataFrame

from ledgerloom.forecasting.ensemble import ensemble_forecast
from ledgerloom.forecasting.members import MODELS
from ledgerloom.forecasting.series import FEATURE_DRIVERS, HORIZON
from ledgerloom.functions.formulas import derive, quoted, record, summarize
from ledgerloom.vocabulary import ENTITY_KEY, ENTITY_MONTH_KEY

FIT_INPUTS = ("revenue", *FEATURE_DRIVERS)


def compute_history_fingerprints(history_df: DataFrame) -> DataFrame:
    """Return each entity's ``history_months`` and a ``fingerprint`` of its inputs, the member names and the horizon.

    Row order, submission ids and other measures are ignored. Nulls compare equal, and -0.0 is normalized to 0.0.
    """
    month_struct = record(
        month="unix_date(month_start)", **{name: f"{name} + 0D" for name in FIT_INPUTS}
    )
    settings = quoted(f"{' '.join(MODELS)} {HORIZON}")
    months_json = f"to_json(sort_array(collect_list({month_struct})))"
    return summarize(
        history_df,
        ENTITY_KEY,
        history_months="int(count(*))",
        fingerprint=f"sha2({settings} || {months_json}, 256)",
    )


def detect_history_changes(
    history_df: DataFrame, stored_df: DataFrame | None
) -> DataFrame:
    """Compare current fingerprints with the store and add each entity's ``outcome``: "added", "kept" or "refitted"."""
    fingerprints_df = compute_history_fingerprints(history_df)
    if stored_df is None:
        return derive(fingerprints_df, outcome="'added'")
    stored_fingerprints_df = stored_df.filter("step = 1").selectExpr(
        *ENTITY_KEY, "fingerprint AS fitted_on"
    )
    outcome_expr = "CASE WHEN fitted_on IS NULL THEN 'added' WHEN fitted_on = fingerprint THEN 'kept' ELSE 'refitted' END"
    return derive(
        fingerprints_df.join(stored_fingerprints_df, list(ENTITY_KEY), "left"),
        outcome=outcome_expr,
    ).drop("fitted_on")


def refit_changed_forecasts(
    history_df: DataFrame, stored_df: DataFrame | None, status_df: DataFrame
) -> DataFrame:
    """``ensemble_forecast`` of the ``reviewed`` entities, with their columns, taken from the store for those kept.

    ``previous_forecast`` is what the store had for the same entity and month. Stored entities that are not among the
    reviewed ones drop out. This looks at ``reviewed`` at once, so that no model is even planned if all are kept.
    """
    changed_df = status_df.filter("outcome != 'kept'")
    if stored_df is None:
        return derive(
            _forecast_entities(history_df, changed_df), previous_forecast="double(NULL)"
        )
    unchanged_df = derive(stored_df.drop("outcome"), previous_forecast="forecast").join(
        status_df.filter("outcome = 'kept'").select(*ENTITY_KEY, "outcome"),
        list(ENTITY_KEY),
    )
    if changed_df.isEmpty():
        return unchanged_df.select(stored_df.columns)
    previous_df = stored_df.selectExpr(
        *ENTITY_MONTH_KEY, "forecast AS previous_forecast"
    )
    return unchanged_df.unionByName(
        _forecast_entities(history_df, changed_df).join(
            previous_df, list(ENTITY_MONTH_KEY), "left"
        )
    ).select(stored_df.columns)


def _forecast_entities(history_df: DataFrame, entities_df: DataFrame) -> DataFrame:
    return ensemble_forecast(
        history_df.join(entities_df, list(ENTITY_KEY), "left_semi")
    ).join(entities_df, list(ENTITY_KEY))
