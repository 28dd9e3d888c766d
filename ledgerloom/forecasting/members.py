"""The members of an ensemble. Each turns the ``known`` and ``wanted`` months of a fit window into predictions."""

import logging
from collections.abc import Callable, Sequence
from types import ModuleType
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, pandas_udf

from ledgerloom.forecasting import arima, boosted, seasonal
from ledgerloom.forecasting.series import (
    FEATURE_DRIVERS,
    HORIZON,
    feature_columns,
    build_fit_windows,
    with_lags,
)
from ledgerloom.functions.formulas import array_expr, derive, quoted, record
from ledgerloom.functions.periods import month_from_number
from ledgerloom.functions.timeline import Timeline
from ledgerloom.session import repartition_evenly
from ledgerloom.vocabulary import ENTITY_KEY

# Rule-based members, as the prediction for one wanted month ``w``.
BASELINE_FORMULAS = {
    "last": "element_at(known, -1).value",
    "same_month": "try_element_at(filter(known, k -> k.month % 12 = w.month % 12), -1).value",
    "drift": """element_at(known, -1).value
        + (element_at(known, -1).value - known[0].value) / (element_at(known, -1).month - known[0].month)
        * (w.month - element_at(known, -1).month)""",
}


class Model(NamedTuple):
    """A fitted member: its code, when a window holds enough to fit it, and the arguments of its ``forecast``."""

    code: ModuleType
    fittable: str
    arguments: Sequence[str]


_SERIES_ARGS = ("known.month", "known.value", "wanted.month")
MODELS = {
    "arima": Model(arima, "known IS NOT NULL", ("known.value", "wanted.month")),
    "seasonal": Model(seasonal, f"size(known) >= {seasonal.MIN_MONTHS}", _SERIES_ARGS),
    "boosted": Model(
        boosted,
        f"size(array_compact(known.sample)) >= {boosted.MIN_SAMPLES}",
        (
            "flatten(array_compact(known.sample))",
            "element_at(known, -1).drivers",
            *_SERIES_ARGS,
        ),
    ),
}
SERIES_PER_BATCH = 128


def predict(
    history: DataFrame,
    members: Sequence[str],
    keys: Sequence[str] = ENTITY_KEY,
    target: str = "revenue",
    horizon: int | str = HORIZON,
    drivers: Sequence[str] = FEATURE_DRIVERS,
) -> DataFrame:
    """Every member's ``forecast`` for each series, ``phase`` and ``step``; null where the member could not give one.

    ``fitted_months`` is the length of the fit window, and null for a series too short to backtest.
    """
    unknown = [member for member in members if member not in BASELINE_FORMULAS | MODELS]
    if unknown:
        raise ValueError(
            f"Unknown forecast members {unknown}; choose from {', '.join(BASELINE_FORMULAS | MODELS)}"
        )
    history = repartition_evenly(history, keys)
    extras = {}
    if "boosted" in members:
        history = _with_training_rows(history, keys, target, drivers)
        extras = {"sample": "sample", "drivers": "drivers"}
    windows = build_fit_windows(history, keys, target, horizon, **extras)
    predicted = windows.withColumns(
        {f"by_{member}": predict_member(member) for member in members}
    )
    by_member = array_expr(
        record(
            member=quoted(member), member_order=str(order), predictions=f"by_{member}"
        )
        for order, member in enumerate(members)
    )
    steps = predicted.selectExpr(
        *keys,
        "phase",
        "array_size(known) AS fitted_months",
        "wanted",
        f"inline({by_member})",
    )
    return steps.selectExpr("*", "posexplode_outer(wanted) AS (place, w)").selectExpr(
        *keys,
        "member",
        "member_order",
        "phase",
        "fitted_months",
        "place + 1 AS step",
        f"{month_from_number('w.month')} AS month_start",
        "w.actual",
        "predictions[place] AS forecast",
    )


def predict_member(member: str) -> Column:
    """One member's predictions for a fit window, as an array that is null unless it covers every wanted month."""
    if member in BASELINE_FORMULAS:
        predicted = f"transform(wanted, w -> {BASELINE_FORMULAS[member]})"
        return expr(
            f"get(filter(array({predicted}), path -> forall(path, value -> value IS NOT NULL)), 0)"
        )
    model = MODELS[member]
    return _make_forecast_udf(model.code)(
        expr(f"coalesce({model.fittable}, false)"), *map(expr, model.arguments)
    )


def _with_training_rows(
    history: DataFrame, keys: Sequence[str], target: str, drivers: Sequence[str]
) -> DataFrame:
    """Add each month's complete training ``sample``, or null, and the latest known value of the ``drivers``."""
    columns = feature_columns(target, drivers)
    latest = array_expr(
        Timeline(keys).so_far(f"last({driver}, true)") for driver in drivers
    )
    return derive(
        with_lags(history, keys, target),
        sample=f"if({' AND '.join(f'{column} IS NOT NULL' for column in columns)}, {array_expr(columns)}, NULL)",
        drivers=f"cast({latest} AS array<double>)",
    )


def _make_forecast_udf(model: ModuleType) -> Callable[..., Column]:
    """Wrap a model as a vectorised function in which a failed or non-finite fit costs only its own series."""
    # The model's code travels with the task, so executors need NumPy but not this package.
    cloudpickle.register_pickle_by_value(model)

    def attempt(batch: pd.DataFrame) -> list[np.ndarray | None]:
        try:
            with np.errstate(all="ignore"):
                paths = model.forecast(
                    *(batch[argument].tolist() for argument in batch)
                )
        except Exception as error:
            if len(batch) > 1:
                return [attempt(batch.iloc[[row]])[0] for row in range(len(batch))]
            logging.getLogger("ledgerloom").warning(
                "A fit of %s failed: %r", model.__name__, error
            )
            return [None]
        return [path if np.isfinite(path).all() else None for path in paths]

    def fit(fittable: pd.Series, *arguments: pd.Series) -> pd.Series:
        windows = pd.concat(arguments, axis=1, ignore_index=True)[fittable]
        windows = windows.sort_values(0, key=lambda first: first.map(len))
        paths = [None] * len(fittable)
        for start in range(0, len(windows), SERIES_PER_BATCH):
            batch = windows.iloc[start : start + SERIES_PER_BATCH]
            for row, path in zip(batch.index, attempt(batch)):
                paths[row] = path
        return pd.Series(paths, dtype=object)

    return pandas_udf(fit, "array<double>")
