"""Star schema with six surrogate-keyed dimension tables and six fact tables built from the wide monthly table.

The geo, function, account and segment dimensions are broadcast, since the wide table's columns limit how many members a
fact can reference. Spark broadcasts the scenario dimension if its runtime size allows, and otherwise splits skewed
partitions.
"""

from collections.abc import Iterable, Iterator, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from ledgerloom.functions.formulas import (
    array_expr,
    derive,
    in_list_expr,
    quoted,
    record,
    summarize,
)
from ledgerloom.functions.periods import date_key, with_period_columns
from ledgerloom.operators.constraints import ForeignKey, NotNull, Rule, Unique
from ledgerloom.operators.monthly import (
    get_member_codes,
    unpivot_members,
    add_missing_measures,
)
from ledgerloom.operators.statements import BALANCE_CHECK
from ledgerloom.sources.schemas import double_columns
from ledgerloom.sources.tables import create_literal_table
from ledgerloom.vocabulary import (
    ACTUAL,
    BALANCE_MEASURES,
    BASE_PLAN,
    CASH_FLOW_MEASURES,
    DRIVER_MEASURES,
    ENTITY_KEY,
    PL_MEASURES,
    REVENUE_STREAMS,
    SCENARIO_LABELS,
    SCENARIO_MONTH_KEY,
)

ACCOUNTS = (
    *REVENUE_STREAMS,
    "revenue",
    *(
        measure
        for measure in PL_MEASURES
        if measure not in ("opex", "depreciation", "capex")
    ),
)
SEGMENT_ACCOUNTS = {
    "platform_operating_income": "platform",
    "frontier_operating_income": "frontier",
}

# Scenarios present in every warehouse. They sort before the what-if scenarios.
BUILT_IN_SCENARIOS = (
    {
        "code": BASE_PLAN,
        "sort_order": 1,
        "group_name": "plan",
        "description": "Annual operating plan / budget",
    },
    {
        "code": ACTUAL,
        "sort_order": 2,
        "group_name": "actual",
        "description": SCENARIO_LABELS[ACTUAL],
    },
)

# Column mapping from ``code_dimensions`` to each dimension table, excluding the key and code columns.
DIMENSION_ATTRIBUTES = {
    "geo": {"group_name": "region"},
    "function": {"group_name": "cost_center"},
    "segment": {"group_name": "segment_group"},
    "scenario": {"group_name": "scenario_type", "description": "description"},
    "account": {"group_name": "line_group", "statement": "statement", "sign": "sign"},
}

FACT_KEYS = {"entity_id": "bigint", "date_key": "int", "scenario_key": "int"}
FACT_SCHEMAS = {
    "fact_pl": {
        **FACT_KEYS,
        "account_key": "int",
        "segment_key": "int",
        "amount": "double",
    },
    "fact_revenue": {
        **FACT_KEYS,
        "geo_key": "int",
        **double_columns("mau_millions", "arpu", "fx_rate", "ads_revenue"),
    },
    "fact_headcount": {
        **FACT_KEYS,
        "function_key": "int",
        **double_columns("headcount", "cash_comp", "sbc"),
    },
    "fact_balance_sheet": {
        **FACT_KEYS,
        **double_columns(*BALANCE_MEASURES, "balance_check"),
    },
    "fact_cash_flow": {
        **FACT_KEYS,
        **double_columns(*CASH_FLOW_MEASURES, "depreciation", "sbc", "capex"),
    },
    "fact_drivers": {**FACT_KEYS, **double_columns(*DRIVER_MEASURES)},
}
# The column that forms a unique key with ``FACT_KEYS`` in fact tables that have multiple rows per month.
FACT_MEMBERS = {
    "fact_pl": "account_key",
    "fact_revenue": "geo_key",
    "fact_headcount": "function_key",
}
STATEMENT_FACTS = ("fact_balance_sheet", "fact_cash_flow", "fact_drivers")

# Reporting periods within a year, as (period type, label suffix, first month, last month).
PERIODS = (
    *(("month", f"-{month:02d}", month, month) for month in range(1, 13)),
    *(
        ("quarter", f"-Q{quarter}", 3 * quarter - 2, 3 * quarter)
        for quarter in range(1, 5)
    ),
    ("year", "", 1, 12),
)

Dimensions = Mapping[str, DataFrame]


def _star_rules() -> Iterator[Rule]:
    natural_keys = {
        "date": "month_start",
        **{dimension: f"{dimension}_code" for dimension in DIMENSION_ATTRIBUTES},
    }
    for dimension, natural_key in natural_keys.items():
        for role, column in (("key", f"{dimension}_key"), ("code", natural_key)):
            yield NotNull(f"dim_{dimension}", f"null_{role}", (column,))
            yield Unique(f"dim_{dimension}", f"repeated_{role}", (column,))
    for fact, columns in FACT_SCHEMAS.items():
        yield Unique(
            fact,
            "repeated_key",
            (*FACT_KEYS, FACT_MEMBERS[fact]) if fact in FACT_MEMBERS else (*FACT_KEYS,),
        )
        for key in (column for column in columns if column.endswith("_key")):
            yield ForeignKey(
                fact, f"orphan_{key}", (key,), f"dim_{key.removesuffix('_key')}", (key,)
            )
            # ``segment_key`` is nullable because only the two segment accounts have a segment.
            if key != "segment_key":
                yield NotNull(fact, f"null_{key}", (key,))
    yield NotNull("fact_pl", "null_amount", ("amount",))


# Not-null, unique and foreign key constraints for the dimension and fact tables.
STAR_RULES = tuple(_star_rules())


def dim_date(monthly: DataFrame) -> DataFrame:
    """Build the date dimension, with a date key and period labels for each distinct month in the input."""
    months = with_period_columns(monthly.select("month_start").distinct())
    return months.select(
        "date_key", "month_start", "year", "quarter", "month", "fiscal_period"
    )


def code_dimensions(code_lists: DataFrame, scenario_library: DataFrame) -> DataFrame:
    """Return the members of the five code dimensions, each with surrogate keys from 1 by declared order, then code."""
    schema = {
        "code": "string",
        "sort_order": "int",
        "group_name": "string",
        "description": "string",
    }
    built_in_scenarios = create_literal_table(
        code_lists.sparkSession, schema, BUILT_IN_SCENARIOS
    )
    what_if_scenarios = scenario_library.selectExpr(
        "scenario AS code",
        "sort_order",
        "'scenario' AS group_name",
        "scenario_label AS description",
    )
    scenarios = derive(
        built_in_scenarios.unionByName(what_if_scenarios),
        dimension="'scenario'",
        is_what_if="group_name = 'scenario'",
    )
    members = code_lists.withColumnRenamed("list_name", "dimension").unionByName(
        scenarios, allowMissingColumns=True
    )
    return members.selectExpr(
        "dimension",
        "row_number() OVER (PARTITION BY dimension ORDER BY is_what_if, sort_order, code) AS member_key",
        "code",
        "group_name",
        "description",
        "if(dimension = 'account', 'PL', NULL) AS statement",
        "if(dimension = 'account', 1, NULL) AS sign",
    )


def split_dimensions(members: DataFrame) -> dict[str, DataFrame]:
    """Split the output of ``code_dimensions`` into dimension tables such as ``dim_geo`` and ``dim_function``."""
    return {
        f"dim_{dimension}": members.filter(f"dimension = '{dimension}'").selectExpr(
            *(
                f"{common_column} AS {dim_column}"
                for common_column, dim_column in _dimension_columns(dimension).items()
            )
        )
        for dimension in DIMENSION_ATTRIBUTES
    }


def union_dimensions(dimensions: Dimensions) -> DataFrame:
    """Union the code dimension tables into one DataFrame. Inverse of ``split_dimensions``."""
    tables = (
        dimensions[f"dim_{dimension}"].selectExpr(
            f"'{dimension}' AS dimension",
            *(
                f"{dim_column} AS {common_column}"
                for common_column, dim_column in _dimension_columns(dimension).items()
            ),
        )
        for dimension in DIMENSION_ATTRIBUTES
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def attach_keys(monthly: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Add ``date_key`` and ``scenario_key``, dropping rows with an unknown scenario (see ``rejected_months``)."""
    return derive(
        monthly.join(_scenario_keys(dimensions), "scenario"),
        date_key=date_key("month_start"),
    )


def fact_pl(monthly: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Build the P&L fact: non-null amounts by month and account. Totals are included, so never sum across accounts."""
    return account_cells(monthly, dimensions).filter("amount IS NOT NULL")


def account_cells(monthly: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Unpivot to one row per month and account in the ``fact_pl`` schema, including null amounts."""
    when_clauses = " ".join(
        f"WHEN '{account}' THEN '{segment}'"
        for account, segment in SEGMENT_ACCOUNTS.items()
    )
    amounts = attach_keys(monthly, dimensions).unpivot(
        _with_partition_column(monthly), list(ACCOUNTS), "account_code", "amount"
    )
    amounts = derive(amounts, segment_code=f"CASE account_code {when_clauses} END")
    keyed_amounts = _with_member_key(amounts, dimensions, "account", ACCOUNTS)
    return _conform_to_fact_schema(
        _with_member_key(
            keyed_amounts, dimensions, "segment", SEGMENT_ACCOUNTS.values()
        ),
        "fact_pl",
    )


def fact_revenue(monthly: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return MAU, ARPU, FX rate and ads revenue by month and geo, dropping rows where all four are null."""
    by_geo = _unpivot_by_member(
        monthly,
        dimensions,
        "geo",
        mau_millions="mau",
        arpu="arpu",
        fx_rate="fx",
        ads_revenue="adsrev",
    )
    return _conform_to_fact_schema(by_geo, "fact_revenue")


def fact_headcount(
    monthly: DataFrame, dimensions: Dimensions, function_assumptions: DataFrame
) -> DataFrame:
    """Return headcount and cash compensation by month and function, dropping rows where both are null.

    Stock-based compensation (SBC) is computed where the entity has an ``sbc_rate`` for the function.
    """
    by_function = _unpivot_by_member(
        monthly, dimensions, "function", headcount="hc", cash_comp="comp"
    )
    joined = by_function.join(
        function_assumptions, [*ENTITY_KEY, "function_code"], "left"
    )
    return _conform_to_fact_schema(
        derive(joined, sbc="cash_comp * sbc_rate"), "fact_headcount"
    )


def fact_statement(monthly: DataFrame, dimensions: Dimensions, fact: str) -> DataFrame:
    """Build one of the ``STATEMENT_FACTS`` tables, with one row per entity, scenario and month."""
    return _conform_to_fact_schema(
        derive(attach_keys(monthly, dimensions), balance_check=BALANCE_CHECK), fact
    )


def rejected_months(monthly: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return the rows excluded from all fact tables because of an unknown scenario, with a ``reason`` column."""
    return derive(
        monthly.join(_scenario_keys(dimensions), "scenario", "left_anti"),
        reason="'unknown_scenario'",
    )


def rejected_amounts(monthly: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return amounts excluded from ``fact_pl``, with a ``reason``. The two outputs cover every account amount."""
    joined = monthly.join(_scenario_keys(dimensions), "scenario", "left")
    amounts = joined.unpivot(
        _with_partition_column(monthly, (*SCENARIO_MONTH_KEY, "scenario_key")),
        list(ACCOUNTS),
        "account_code",
        "amount",
    )
    rejected = amounts.filter("scenario_key IS NULL OR amount IS NULL")
    return derive(
        rejected, reason="if(scenario_key IS NULL, 'unknown_scenario', 'null_amount')"
    ).drop("scenario_key")


def aggregate_pl_by_period(facts: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Sum ``fact_pl`` over all entities by scenario and account, for every month, quarter and year.

    Facts are pre-aggregated by entity and year into an array of period sums, so counting a period's entities is a
    simple count. Grouping sets would triple the rows and require a distinct count. Dimension labels are joined last.
    """
    group_keys = ("scenario_key", "account_key", "segment_key", "year")
    dated_facts = derive(
        facts, year="date_key div 10000", month="date_key div 100 % 100"
    )
    sums_expr = array_expr(
        f"sum(amount) FILTER (WHERE month BETWEEN {first} AND {last})"
        for _, _, first, last in PERIODS
    )
    periods_expr = array_expr(
        record(
            period=f"concat(year, '{suffix}')",
            period_type=quoted(period_type),
            amount=f"sum(sums[{index}])",
            entities=f"count(sums[{index}])",
        )
        for index, (period_type, suffix, _, _) in enumerate(PERIODS)
    )
    return (
        summarize(
            summarize(dated_facts, (*ENTITY_KEY, *group_keys), sums=sums_expr),
            group_keys,
            periods=periods_expr,
        )
        .selectExpr(*group_keys, "inline_outer(periods)")
        .filter("entities > 0")
        .join(dimensions["dim_scenario"], "scenario_key")
        .join(dimensions["dim_account"], "account_key")
        .join(dimensions["dim_segment"], "segment_key", "left")
        .selectExpr(
            "scenario_code AS scenario",
            "account_code AS account",
            "period",
            "period_type",
            "scenario_type",
            "line_group",
            "segment_code AS segment",
            "amount",
            "entities",
        )
    )


def _dimension_columns(dimension: str) -> dict[str, str]:
    return {
        "member_key": f"{dimension}_key",
        "code": f"{dimension}_code",
        **DIMENSION_ATTRIBUTES[dimension],
    }


def _scenario_keys(dimensions: Dimensions) -> DataFrame:
    return dimensions["dim_scenario"].selectExpr(
        "scenario_code AS scenario", "scenario_key"
    )


def _unpivot_by_member(
    monthly: DataFrame, dimensions: Dimensions, dimension: str, /, **prefixes: str
) -> DataFrame:
    """Unpivot to one row per month and member with surrogate keys, dropping rows where all measures are null.

    ``prefixes`` maps each output measure to its column prefix in the wide table.
    """
    members = get_member_codes(monthly, list(prefixes.values()))
    wide = add_missing_measures(
        monthly,
        (f"{prefix}_{member}" for prefix in prefixes.values() for member in members),
    )
    column_templates = {
        measure: f"{prefix}_{{}}" for measure, prefix in prefixes.items()
    }
    unpivoted = unpivot_members(
        attach_keys(wide, dimensions),
        _with_partition_column(monthly),
        f"{dimension}_code",
        members,
        **column_templates,
    )
    return _with_member_key(
        unpivoted.dropna("all", subset=list(column_templates)),
        dimensions,
        dimension,
        members,
    )


def _with_member_key(
    df: DataFrame, dimensions: Dimensions, dimension: str, members: Iterable[str]
) -> DataFrame:
    """Look up the surrogate key. Codes come from column names, so an unmatched code is a configuration error."""
    code_column = f"{dimension}_code"
    key_column = f"{dimension}_key"
    lookup = (
        dimensions[f"dim_{dimension}"]
        .filter(in_list_expr(code_column, members))
        .selectExpr(code_column, f"{key_column} AS listed_key")
    )
    joined = df.join(broadcast(lookup), code_column, "left")
    error_expr = (
        f"raise_error(concat('The {dimension} code list lacks ', {code_column}))"
    )
    return derive(
        joined,
        **{
            key_column: f"if({code_column} IS NULL, NULL, coalesce(listed_key, {error_expr}))"
        },
    ).drop("listed_key")


def _with_partition_column(df: DataFrame, keys: Iterable[str] = FACT_KEYS) -> list[str]:
    """Return ``keys`` plus the ``quarter`` partition column, if present, to preserve partition pruning."""
    return [*keys, "quarter"] if "quarter" in df.columns else [*keys]


def _conform_to_fact_schema(df: DataFrame, fact: str) -> DataFrame:
    cast_exprs = (
        f"cast({name} AS {sql_type}) AS {name}"
        for name, sql_type in FACT_SCHEMAS[fact].items()
    )
    return df.selectExpr(*_with_partition_column(df, cast_exprs))
