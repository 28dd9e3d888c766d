"""Three-statement financial projections for every entity and scenario.

All joins run at entity grain, and the last shuffle runs at entity-scenario grain. Monthly rows, by far the
largest dataset, are generated in the final stage and are never shuffled.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from ledgerloom.functions.formulas import with_defaults
from ledgerloom.functions.scan import Balance
from ledgerloom.operators.statements import (
    EQUITY,
    STATEMENT_INPUTS,
    entity_terms,
    three_statements,
)
from ledgerloom.plans import drivers
from ledgerloom.plans.adjustments import apply_adjustments
from ledgerloom.plans.scenarios import expand_scenarios
from ledgerloom.session import repartition_evenly, estimate_partition_count
from ledgerloom.sources.tables import read_tables
from ledgerloom.vocabulary import (
    DRIVER_MEASURES,
    ENTITY_KEY,
    FUNCTION_MEASURES,
    GEO_MEASURES,
    MEASURES,
    MEMBER_COLUMN_PATTERN,
    PLAN_MONTHS,
    ENTITY_SCENARIO_KEY,
    SCENARIO_MONTH_KEY,
)

PLAN_MEASURES = (*MEASURES, "balance_check")
# Measures not used by the statements. They are packed into a struct so each step copies one column instead of many.
DETAIL_MEASURES = tuple(
    measure
    for measure in (
        *DRIVER_MEASURES,
        "headcount_total",
        *FUNCTION_MEASURES,
        *GEO_MEASURES,
    )
    if measure not in STATEMENT_INPUTS
)
# Each task sorts the monthly rows it generates; this many rows fit in a few hundred megabytes.
MONTHS_PER_TASK = 150_000
# Shocks are computed across monthly rows that still include all entity assumptions, so the rows are much wider.
SHOCKED_MONTHS_PER_TASK = 100_000


@dataclass(frozen=True)
class Assumptions:
    """Input tables holding each entity's planning assumptions."""

    entity_assumptions: DataFrame
    geo_assumptions: DataFrame
    function_assumptions: DataFrame
    plan_adjustments: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Assumptions":
        """Read the four assumption tables from ``data_dir``."""
        return cls(
            *read_tables(spark, data_dir, *(field.name for field in fields(cls)))
        )

    def entities(self, months: int = PLAN_MONTHS) -> DataFrame:
        """Return one row per entity with all its assumptions, including adjustment factors for ``months`` months."""
        return (
            entity_terms(self.entity_assumptions, self.function_assumptions)
            .transform(drivers.with_geos, self.geo_assumptions)
            .transform(apply_adjustments, self.plan_adjustments, months)
        )

    def tasks(
        self, scenarios: DataFrame, months: int = PLAN_MONTHS, has_shocks: bool = False
    ) -> int:
        """Estimate the number of tasks needed to project ``months`` months for every entity and scenario in memory."""
        row_count = self.entity_assumptions.count() * scenarios.count() * months
        return estimate_partition_count(
            scenarios.sparkSession,
            row_count,
            SHOCKED_MONTHS_PER_TASK if has_shocks else MONTHS_PER_TASK,
        )


def build_planning_months(
    entities: DataFrame,
    scenarios: DataFrame,
    months: int = PLAN_MONTHS,
    /,
    **figures: Balance | str,
) -> DataFrame:
    """Build the month spine with entity columns and scenario parameters, partitioned by entity and scenario."""
    entity_scenarios = repartition_evenly(
        expand_scenarios(entities, scenarios), ENTITY_SCENARIO_KEY
    )
    return drivers.build_month_spine(
        with_defaults(entity_scenarios, drivers.VENTURE_DEFAULTS), months, **figures
    )


def three_statement_plan(
    assumptions: Assumptions,
    scenarios: DataFrame,
    months: int = PLAN_MONTHS,
    shocks: Mapping[str, str] | None = None,
    measures: Sequence[str] = PLAN_MEASURES,
    partition_by_entity: bool = False,
) -> DataFrame:
    """Project every entity under each scenario, returning the wide monthly schema plus ``balance_check``.

    ``shocks`` maps driver names to SQL expressions for their multipliers. Spark cannot prune columns carried through
    a cumulative scan, so pass ``measures`` if only a few are needed. The result is partitioned by entity and scenario.
    With ``partition_by_entity``, the scenarios are broadcast and all scenarios of an entity share a partition.
    """
    customer_rollforward = drivers.apply_shock_factors(
        drivers.CUSTOMER_ROLLFORWARD, shocks or {}
    )
    entities = assumptions.entities(months)
    num_partitions = assumptions.tasks(scenarios, months, bool(shocks))
    if partition_by_entity:
        entity_scenarios = expand_scenarios(
            entities.repartition(num_partitions, *ENTITY_KEY), broadcast(scenarios)
        )
    else:
        entity_scenarios = repartition_evenly(
            expand_scenarios(entities, scenarios), ENTITY_SCENARIO_KEY, num_partitions
        )
    spine = drivers.build_month_spine(
        with_defaults(entity_scenarios, drivers.VENTURE_DEFAULTS),
        months,
        **customer_rollforward,
    )
    return project_statements(drivers.project_drivers(spine, shocks), measures).drop(
        "plan_month"
    )


def project_statements(
    months: DataFrame, measures: Sequence[str] = PLAN_MEASURES
) -> DataFrame:
    """Compute the statements from ``project_drivers`` output and return wide monthly rows with ``measures``."""
    detail_columns = [
        measure
        for measure in measures
        if measure in DETAIL_MEASURES or MEMBER_COLUMN_PATTERN.fullmatch(measure)
    ]
    detail_expr = f"struct({', '.join(['plan_month', *detail_columns])}) AS detail"
    inputs = months.selectExpr(*SCENARIO_MONTH_KEY, *STATEMENT_INPUTS, detail_expr)
    return three_statements(
        inputs,
        ENTITY_SCENARIO_KEY,
        with_equity=any(measure in EQUITY for measure in measures),
    ).selectExpr(
        *SCENARIO_MONTH_KEY,
        "detail.plan_month",
        "'plan' AS run_mode",
        *(
            f"detail.{measure}" if measure in detail_columns else measure
            for measure in measures
        ),
    )
