"""Serve a table of forecast requests, each for any entity, scenario, measure and horizon."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from ledgerloom.forecasting.ensemble import INTERVAL_COLUMNS, ensemble_forecast
from ledgerloom.forecasting.series import FEATURE_DRIVERS, HORIZON
from ledgerloom.functions.formulas import (
    array_expr,
    derive,
    in_list_expr,
    quoted,
    summarize,
)
from ledgerloom.operators.joins import salted_left_join
from ledgerloom.operators.monthly import current_rows
from ledgerloom.vocabulary import (
    ACTUAL,
    MEASURES,
    ENTITY_SCENARIO_KEY,
    SCENARIO_MONTH_KEY,
)

REQUEST_DEFAULTS = {"scenario": ACTUAL, "measure_name": "revenue", "horizon": HORIZON}
MAX_HORIZON = 18
SERIES_KEY = (*ENTITY_SCENARIO_KEY, "measure_name", "horizon")
TRACK_BUCKETS = 1 << 16


def validate_requests(requests_df: DataFrame) -> DataFrame:
    """Fill defaults, deduplicate requests and add ``fault``: the rejection reason, or null for a valid request."""
    return derive(
        requests_df.select("request_id", *SERIES_KEY)
        .fillna(REQUEST_DEFAULTS)
        .distinct(),
        fault=f"""CASE
            WHEN horizon NOT BETWEEN 1 AND {MAX_HORIZON} THEN 'bad_horizon'
            WHEN NOT {in_list_expr("measure_name", MEASURES)} THEN 'bad_measure'
        END""",
    )


def get_requested_histories(
    requested_series_df: DataFrame, submissions_df: DataFrame
) -> DataFrame:
    """Return the current ``value`` and drivers for each month of the requested series, dropping null values.

    Only requested measures are read, and wide rows are pruned before the shuffle. To do so, entity-scenario keys
    are hashed into a fixed number of buckets, and the measures requested for each bucket are broadcast.
    """
    measures = (
        sorted(
            row.measure_name
            for row in requested_series_df.select("measure_name").distinct().collect()
        )
        or MEASURES[:1]
    )
    names_expr = array_expr(map(quoted, measures))
    bucket_expr = f"pmod(hash({', '.join(ENTITY_SCENARIO_KEY)}), {TRACK_BUCKETS})"
    positions_expr = f"collect_set(tinyint(array_position({names_expr}, measure_name)))"
    bucket_measures_df = broadcast(
        summarize(
            derive(requested_series_df, bucket=bucket_expr),
            ["bucket"],
            places=positions_expr,
        )
    )
    unpivoted_df = derive(
        derive(submissions_df, bucket=bucket_expr).join(bucket_measures_df, "bucket"),
        place="explode(places)",
    ).selectExpr(
        *SCENARIO_MONTH_KEY,
        "submission_id",
        f"element_at({names_expr}, place) AS measure_name",
        f"element_at({array_expr(measures)}, place) AS value",
        *FEATURE_DRIVERS,
    )
    versions_df = unpivoted_df.join(
        requested_series_df, [*ENTITY_SCENARIO_KEY, "measure_name"]
    )
    return current_rows(versions_df, (*SERIES_KEY, "month_start")).filter(
        "value IS NOT NULL"
    )


def forecast_on_request(requests_df: DataFrame, submissions_df: DataFrame) -> DataFrame:
    """Return one row per request and step, or a single row with step 0 and the reason if a request cannot be served.

    ``submissions_df`` may hold several versions of a month. Each series is fitted once, even if requests share it.
    """
    validated_df = validate_requests(requests_df)
    history_df = get_requested_histories(
        validated_df.filter("fault IS NULL").select(*SERIES_KEY).distinct(),
        submissions_df,
    )
    forecasts_df = ensemble_forecast(
        history_df, keys=SERIES_KEY, target="value", horizon="horizon"
    )
    joined_df = salted_left_join(
        validated_df, forecasts_df.filter("status = 'ok'"), SERIES_KEY, "request_id"
    )
    return joined_df.selectExpr(
        "request_id",
        "coalesce(step, 0) AS step",
        *SERIES_KEY,
        "coalesce(fault, status, 'no_forecast') AS status",
        "month_start",
        "forecast",
        *INTERVAL_COLUMNS,
    )
