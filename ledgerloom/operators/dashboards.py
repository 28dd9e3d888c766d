"""Dashboard views of the quarterly KPIs: by audience, latest periods, peer benchmarks, display text and JSON."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType

from ledgerloom.functions.formatting import (
    format_card_money,
    format_money,
    format_percent,
)
from ledgerloom.functions.formulas import array_expr, derive, quoted, record, summarize
from ledgerloom.functions.timeline import Timeline
from ledgerloom.operators.kpis import EFFICIENCY
from ledgerloom.vocabulary import ENTITY_SCENARIO_KEY, SCENARIO_QUARTER_KEY

# The KPIs each audience sees, in display order.
AUDIENCES = {
    "CFO": (
        "revenue",
        "operating_margin",
        "fcf",
        "fcf_margin",
        "capex_pct_revenue",
        "sbc_pct_revenue",
        "rule_of_40",
        "revenue_per_head",
    ),
    "CEO": (
        "revenue",
        "revenue_yoy",
        "operating_income",
        "rule_of_40",
        "frontier_operating_income",
        "nrr",
    ),
    "Board": (
        "revenue",
        "revenue_yoy",
        "operating_margin",
        "net_margin",
        "fcf",
        "rule_of_40",
        "frontier_drag_bps",
        "capex_pct_revenue",
    ),
    "Investor": (
        "revenue_yoy",
        "operating_margin",
        "fcf_margin",
        "sbc_pct_revenue",
        "rule_of_40",
        "magic_number",
        "nrr",
    ),
    "Department": (
        "rnd_pct_revenue",
        "snm_pct_revenue",
        "revenue_per_head",
        "headcount_total",
    ),
}
PEER_KPIS = ("operating_margin", *EFFICIENCY)
PEER_PERCENTILES = (10, 25, 50, 75, 90)


def audience_columns(kpis: DataFrame, audience: str) -> list[str]:
    """Return the audience's KPIs that exist as columns in ``kpis``, in display order."""
    return [kpi for kpi in AUDIENCES[audience] if kpi in kpis.columns]


def audience_kpis(
    kpis: DataFrame, audiences: Sequence[str] = tuple(AUDIENCES)
) -> DataFrame:
    """Unpivot to one row per entity, scenario, quarter, audience and KPI listed for that audience.

    Audience names are case-insensitive. KPIs missing from ``kpis`` are skipped, and the others keep their positions.
    """
    canonical_names = {name.lower(): name for name in AUDIENCES}
    unknown = [name for name in audiences if name.lower() not in canonical_names]
    if unknown or not audiences:
        raise ValueError(
            f"Unknown audience {unknown}; choose from {', '.join(AUDIENCES)}"
        )
    kpi_structs = (
        record(
            audience=quoted(audience),
            kpi=quoted(kpi),
            position=str(AUDIENCES[audience].index(kpi) + 1),
            value=kpi,
        )
        for audience in dict.fromkeys(
            canonical_names[name.lower()] for name in audiences
        )
        for kpi in audience_columns(kpis, audience)
    )
    row_type = "struct<audience: string, kpi: string, position: int, value: double>"
    return kpis.selectExpr(
        *SCENARIO_QUARTER_KEY,
        f"inline(cast({array_expr(kpi_structs)} AS array<{row_type}>))",
    )


def trailing_periods(kpis: DataFrame, num_quarters: int) -> DataFrame:
    """Return the latest ``num_quarters`` rows per entity and scenario, ranked by ``recency`` (1 is the latest)."""
    return derive(
        kpis, recency=Timeline(ENTITY_SCENARIO_KEY, "quarter DESC").position()
    ).filter(f"recency <= {num_quarters:d}")


def latest_snapshot(kpis: DataFrame) -> DataFrame:
    """Return the latest quarter for each entity and scenario, even if it is partial."""
    return trailing_periods(kpis, 1).drop("recency")


def compute_peer_percentiles(
    kpis: DataFrame, kpi_names: Sequence[str] = PEER_KPIS
) -> DataFrame:
    """Compute the distribution of each KPI across entities, per quarter.

    Percentiles come from mergeable sketches with a rank error of at most 0.01%, so no task has to hold all of a
    quarter's values in memory.
    """
    long_df = kpis.unpivot("quarter", list(kpi_names), "kpi", "value").filter(
        "value IS NOT NULL"
    )
    quantiles = array_expr(f"{percentile / 100}D" for percentile in PEER_PERCENTILES)
    stats = summarize(
        long_df,
        ("quarter", "kpi"),
        entities="count(*)",
        lowest="min(value)",
        highest="max(value)",
        estimates=f"percentile_approx(value, {quantiles}, 10000)",
    )
    percentile_exprs = {
        f"p{percentile}": f"estimates[{index}]"
        for index, percentile in enumerate(PEER_PERCENTILES)
    }
    return derive(stats, **percentile_exprs).drop("estimates")


def format_headline_figures(kpis: DataFrame) -> DataFrame:
    """Format each quarter's headline amounts and ratios as display strings."""
    format_exprs = {
        "revenue_text": format_money("revenue"),
        "frontier_text": format_money("frontier_operating_income"),
        "fcf_card": format_card_money("fcf"),
        "revenue_per_head_card": format_card_money("revenue_per_head"),
        "operating_margin_text": format_percent("operating_margin"),
        "revenue_yoy_text": format_percent("revenue_yoy", signed=True),
    }
    return derive(kpis, **format_exprs).select(*SCENARIO_QUARTER_KEY, *format_exprs)


def to_json_records(df: DataFrame) -> DataFrame:
    """Serialize each row to JSON in column ``record``. Null, NaN and infinite values become explicit nulls."""
    fields = {
        field.name: (
            _finite_or_null(field.name)
            if isinstance(field.dataType, DoubleType)
            else field.name
        )
        for field in df.schema
    }
    return df.selectExpr(
        f"to_json({record(**fields)}, map('ignoreNullFields', 'false')) AS record"
    )


def _finite_or_null(expr: str) -> str:
    """Build an expression that replaces non-finite values with null. Spark orders NaN above infinity."""
    return f"if(abs({expr}) < double('inf'), {expr}, NULL)"
