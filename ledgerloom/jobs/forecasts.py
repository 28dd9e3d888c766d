"""Versioned store of every entity's revenue forecast. Readers use the latest complete version.

A refresh only adds a version. Readers see the previous one until it completes, so an interrupted refresh loses no data.
"""

from itertools import count

from pyspark.sql import DataFrame

from ledgerloom.forecasting.series import get_target_history
from ledgerloom.forecasting.store import detect_history_changes, refit_changed_forecasts
from ledgerloom.sources.outputs import OutputFolder

FORECASTS = "forecast_store/{}/forecasts"
ENTITY_STATUS = "forecast_store/{}/entities"


def get_latest_store_version(output: OutputFolder) -> int:
    """Return the number of the latest complete version, or 0 if there is none."""
    return next(
        version
        for version in count()
        if not output.is_complete(FORECASTS.format(version + 1))
    )


def read_forecasts(output: OutputFolder) -> DataFrame:
    """Read the latest stored forecasts, with each member's value, weight and error. Raises if there are none."""
    return output.read(FORECASTS.format(get_latest_store_version(output) or 1))


def refresh_forecasts(output: OutputFolder, monthly_df: DataFrame) -> DataFrame:
    """Write a new forecast version for ``monthly_df``, fitting only new and changed entities, and read it back."""
    latest_version = get_latest_store_version(output)
    history_df = get_target_history(monthly_df)
    stored_df = read_forecasts(output) if latest_version else None
    status_df = output.write(
        ENTITY_STATUS.format(latest_version + 1),
        detect_history_changes(history_df, stored_df),
    )
    return output.write(
        FORECASTS.format(latest_version + 1),
        refit_changed_forecasts(history_df, stored_df, status_df),
    )


def get_current_forecasts(output: OutputFolder, monthly_df: DataFrame) -> DataFrame:
    """Return the stored forecasts for ``monthly_df``, refitting any that are stale without writing to the store."""
    stored_df = read_forecasts(output)
    history_df = get_target_history(monthly_df)
    return refit_changed_forecasts(
        history_df, stored_df, detect_history_changes(history_df, stored_df)
    )
