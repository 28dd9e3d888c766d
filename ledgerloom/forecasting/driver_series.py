"""Univariate forecasts of each entity's operating drivers."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from ledgerloom.forecasting.members import predict_member
from ledgerloom.forecasting.series import HORIZON, build_fit_windows
from ledgerloom.functions.formulas import (
    null_safe_sum,
    array_expr,
    derive,
    record,
    summarize,
)
from ledgerloom.functions.periods import month_from_number
from ledgerloom.functions.timeline import Timeline
from ledgerloom.operators.monthly import get_member_codes, add_missing_measures
from ledgerloom.session import repartition_evenly
from ledgerloom.vocabulary import (
    ENTITY_KEY,
    ENTITY_MONTH_KEY,
    FUNCTION_PREFIXES,
    FUNCTIONS,
    GEO_PREFIXES,
    GEOS,
)


class BusinessLine(NamedTuple):
    """A revenue or payroll line: its reported ``amount``, ``drivers`` and ``share`` of a reported ``total``."""

    amount: str
    drivers: Sequence[str]
    share: str
    total: str


def _build_revenue_stream(
    amount: str, drivers: Sequence[str], implied_revenue: str = "NULL"
) -> BusinessLine:
    return BusinessLine(
        amount, drivers, f"coalesce({amount}, {implied_revenue})", "revenue"
    )


def _build_ads_stream(geo: str) -> BusinessLine:
    implied_revenue = f"mau_{geo} * arpu_{geo} * nvl(fx_{geo}, 1) * 1e6 / 12"
    return _build_revenue_stream(
        f"adsrev_{geo}", (f"mau_{geo}", f"arpu_{geo}"), implied_revenue
    )


OTHER_STREAMS = (
    _build_revenue_stream(
        "cloud_revenue",
        ("cloud_customers", "cloud_arpu_annual"),
        "cloud_customers * cloud_arpu_annual / 12",
    ),
    _build_revenue_stream("device_revenue", ("device_units",)),
    # New-market revenue has no reported driver, so it is used as its own driver.
    _build_revenue_stream("new_geo_revenue", ("new_geo_revenue",)),
)


@dataclass(frozen=True)
class Business:
    """The ``geos`` and ``functions`` that entities report on, and the business lines and drivers derived from them."""

    geos: tuple[str, ...]
    functions: tuple[str, ...]

    @classmethod
    def reported_in(cls, monthly: DataFrame) -> "Business":
        """Build from the predefined geos and functions, plus any others found in the wide table's columns."""
        geos = get_member_codes(monthly, GEO_PREFIXES)
        functions = get_member_codes(monthly, FUNCTION_PREFIXES)
        return cls(
            tuple(dict.fromkeys([*GEOS, *geos])),
            tuple(dict.fromkeys([*FUNCTIONS, *functions])),
        )

    @property
    def lines(self) -> list[BusinessLine]:
        """Business lines for ad revenue by geo, the other revenue streams and payroll by function."""
        payroll = (
            BusinessLine(
                f"comp_{code}", (f"hc_{code}",), f"hc_{code}", "headcount_total"
            )
            for code in self.functions
        )
        return [*map(_build_ads_stream, self.geos), *OTHER_STREAMS, *payroll]

    @property
    def drivers(self) -> list[str]:
        """Names of the driver columns to forecast."""
        line_drivers = (driver for line in self.lines for driver in line.drivers)
        return [*line_drivers, *(f"fx_{geo}" for geo in self.geos), "marketing_spend"]

    @property
    def held(self) -> dict[str, str]:
        """Expressions whose latest values are carried forward as fallbacks for missing drivers or assumptions."""
        return {
            **{line.amount: line.amount for line in self.lines},
            **{
                f"pay_{code}": f"try_divide(comp_{code}, hc_{code})"
                for code in self.functions
            },
            "sbc_rate": f"try_divide(sbc, {null_safe_sum(f'comp_{code}' for code in self.functions)})",
        }


def forecast_drivers(history: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Forecast each reported driver with the seasonal model, returning one wide row per entity, ``phase`` and ``step``.

    Each driver uses all its observations, however stale; a single observation gives a flat forecast. The ``held``
    struct contains the latest fallback values available in that phase. The ``ended`` struct flags discontinued lines,
    keyed by amount column. Additional geos and functions may have missing columns.
    """
    timeline = Timeline(ENTITY_KEY)
    business = Business.reported_in(history)
    lines, drivers = business.lines, business.drivers
    history = add_missing_measures(
        history, [*drivers, *(line.amount for line in lines)]
    )
    latest = {
        name: timeline.so_far(f"last({formula}, true)")
        for name, formula in business.held.items()
    }
    discontinued = {
        line.amount: _is_discontinued(line, lines, timeline) for line in lines
    }
    monthly = derive(
        repartition_evenly(history, ENTITY_KEY),
        standing=record(held=record(**latest), ended=record(**discontinued)),
    )
    windows = build_fit_windows(
        monthly,
        ENTITY_KEY,
        "revenue",
        horizon,
        drivers=array_expr(drivers),
        standing="standing",
    )

    point = record(month="m.month", value="m.drivers[driver]")
    observations = f"filter(transform(known, m -> {point}), m -> m.value IS NOT NULL)"
    series = f"transform(sequence(0, {len(drivers) - 1}), driver -> {observations})"
    series_arrays = windows.filter("known IS NOT NULL").selectExpr(
        *ENTITY_KEY,
        "phase",
        "wanted",
        "element_at(known, -1).standing AS standing",
        f"{series} AS series",
    )
    by_driver = series_arrays.selectExpr(
        "* EXCEPT (series)", "posexplode(series) AS (driver, known)"
    )
    predictions = by_driver.withColumn("path", predict_member("seasonal")).selectExpr(
        "* EXCEPT (known, wanted)",
        "try_element_at(known, -1).value AS level",
        "posexplode(wanted) AS (place, w)",
    )
    steps = derive(
        predictions,
        step="place + 1",
        month_start=month_from_number("w.month"),
        value="if(path[place] < 0, 0, coalesce(path[place], level))",
    )
    pivot_aggs = {
        name: f"max(value) FILTER (WHERE driver = {index})"
        for index, name in enumerate(drivers)
    }
    state_aggs = {"held": "first(standing.held)", "ended": "first(standing.ended)"}
    return summarize(
        steps,
        (*ENTITY_MONTH_KEY, "phase", "step"),
        actual="max(w.actual)",
        **state_aggs,
        **pivot_aggs,
    )


def _is_discontinued(
    line: BusinessLine, lines: Sequence[BusinessLine], timeline: Timeline
) -> str:
    """Build a SQL predicate that checks whether a line is discontinued as of the row's month.

    A line is discontinued if any of its drivers is null and its amount is zero. If the amount is also null, it counts
    as zero when the part of the total not explained by other lines is less than half the line's last known share.
    """
    any_driver_null = " OR ".join(f"{driver} IS NULL" for driver in line.drivers)
    remainder = f"{line.total} - {null_safe_sum(other.share for other in lines if other.total == line.total)}"
    missing_from_total = (
        f"{remainder} < {timeline.so_far(f'last({line.share}, true)')} / 2"
    )
    return f"({any_driver_null}) AND coalesce({line.amount} = 0, {missing_from_total}, false)"
