"""Builders for small input tables. All values are synthetic test data."""

from datetime import date, datetime, timezone
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators.star import ACCOUNTS
from ledgerloom.operators.statements import POLICY_DEFAULTS
from ledgerloom.sources.schemas import INPUT_SCHEMAS
from ledgerloom.vocabulary import FUNCTIONS, GEOS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "array<double>": pa.list_(pa.float64()),
    "array<struct<pl_line: string, fraction: double>>": pa.list_(
        pa.struct({"pl_line": pa.string(), "fraction": pa.float64()})
    ),
    "array<struct<function_code: string, factor: double>>": pa.list_(
        pa.struct({"function_code": pa.string(), "factor": pa.float64()})
    ),
}
DEFAULT_LOADED_AT = datetime(2025, 6, 1, tzinfo=timezone.utc)
_ids = count(1)


def month(offset: int, year: int = 2024) -> date:
    """Return the first day of the month ``offset`` months after January of ``year``."""
    return date(year + offset // 12, offset % 12 + 1, 1)


def submission(
    offset: int, scenario: str = "actual", entity_id: int = 1, **columns
) -> dict:
    """Build a monthly submission. IDs increase with each call, so later submissions rank as newer."""
    keys = {
        "submission_id": next(_ids),
        "entity_id": entity_id,
        "scenario": scenario,
        "month_start": month(offset),
    }
    return {
        **keys,
        "loaded_at": DEFAULT_LOADED_AT,
        "run_mode": "actual" if scenario == "actual" else "plan",
        **columns,
    }


def revenue_series(values, entity_id: int = 1, **columns) -> list[dict]:
    """Build consecutive monthly submissions of actual revenue with constant drivers."""
    drivers = {
        "marketing_spend": 1.0,
        "total_mau_m": 2.0,
        "cloud_customers": 3.0,
        **columns,
    }
    return [
        submission(offset, entity_id=entity_id, revenue=value, **drivers)
        for offset, value in enumerate(values)
    ]


def entry(
    offset: int,
    account_code: str | None,
    amount: str | int | None,
    entity_id: int = 1,
    **columns,
) -> dict:
    """Build a ledger entry posted on the 15th of the month."""
    return {
        "entry_id": next(_ids),
        "entity_id": entity_id,
        "posting_date": month(offset).replace(day=15),
        "recorded_at": DEFAULT_LOADED_AT,
        "account_code": account_code,
        "amount": None if amount is None else Decimal(amount),
        **columns,
    }


def entity(entity_id: int = 1, **columns) -> dict:
    """Build an ``entity_assumptions`` row with zero activity and default policies, overridden by ``columns``."""
    double_columns = [
        name
        for name, sql_type in INPUT_SCHEMAS["entity_assumptions"].items()
        if sql_type == "double"
    ]
    zeros = {name: 0.0 for name in double_columns if name not in POLICY_DEFAULTS}
    return {
        **zeros,
        "entity_id": entity_id,
        "start_year": 2026,
        "reference_spend": 1.0,
        **columns,
    }


def geo(
    code: str,
    mau: float,
    arpu: float,
    mau_growth=0.0,
    arpu_growth=0.0,
    fx=1.0,
    entity_id: int = 1,
) -> dict:
    """Build a ``geo_assumptions`` row."""
    values = (entity_id, code, mau, arpu, mau_growth, arpu_growth, fx)
    return dict(zip(INPUT_SCHEMAS["geo_assumptions"], values))


def function(
    code: str,
    heads=0.0,
    growth=0.0,
    pay=0.0,
    sbc_rate=0.0,
    entity_id: int = 1,
    **allocation: float,
) -> dict:
    """Build a ``function_assumptions`` row. ``allocation`` maps each cost line to its fraction of pay."""
    shares = [
        {"pl_line": line, "fraction": fraction} for line, fraction in allocation.items()
    ]
    return dict(
        zip(
            INPUT_SCHEMAS["function_assumptions"],
            (entity_id, code, heads, growth, pay, sbc_rate, shares),
        )
    )


def scenario_row(scenario: str, sort_order: int = 1, **overrides) -> dict:
    """Build a ``scenario_library`` row."""
    return {
        "scenario": scenario,
        "sort_order": sort_order,
        "scenario_label": f"What if {scenario}",
        **overrides,
    }


def adjustment(
    plan_month: int,
    kind: str,
    member: str | None,
    magnitude,
    note=None,
    entity_id: int = 1,
) -> dict:
    """Build a ``plan_adjustments`` row."""
    values = (next(_ids), entity_id, plan_month, kind, member, magnitude, note)
    return dict(zip(INPUT_SCHEMAS["plan_adjustments"], values))


def question(
    text: str | None, quarter: str | None = "2024-Q1", entity_id: int = 1
) -> dict:
    """Build a ``finance_questions`` row."""
    return dict(
        zip(
            INPUT_SCHEMAS["finance_questions"],
            (next(_ids), entity_id, DEFAULT_LOADED_AT, quarter, text),
        )
    )


def request(scenario=None, measure_name=None, horizon=None, entity_id: int = 1) -> dict:
    """Build a ``forecast_requests`` row."""
    values = (next(_ids), entity_id, DEFAULT_LOADED_AT, scenario, measure_name, horizon)
    return dict(zip(INPUT_SCHEMAS["forecast_requests"], values))


def code_lists() -> list[dict]:
    """Build complete code lists in which consecutive pairs of members tie on ``sort_order``."""
    codes_by_list = {
        "geo": GEOS,
        "function": FUNCTIONS,
        "segment": ("platform", "frontier"),
        "account": ACCOUNTS,
    }
    return [
        {
            "code": code,
            "list_name": name,
            "sort_order": index // 2,
            "group_name": name if index % 3 else None,
        }
        for name, codes in codes_by_list.items()
        for index, code in enumerate(codes)
    ]


def create_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Create an Arrow table with the named input table's schema. Omitted columns are null."""
    schema = pa.schema(
        {
            column: ARROW_TYPES[sql_type]
            for column, sql_type in INPUT_SCHEMAS[name].items()
        }
    )
    return pa.Table.from_pylist(rows, schema)


def create_df(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the named input table's schema."""
    return spark.createDataFrame(create_arrow_table(name, rows))


def add_files(folder: Path, **tables: list[dict]) -> str:
    """Append one Parquet file to each named table and return the data directory path."""
    for name, rows in tables.items():
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        # Write to a hidden file and rename it atomically so a running stream never reads a partial file.
        pq.write_table(create_arrow_table(name, rows), table_dir / "_arriving")
        (table_dir / "_arriving").rename(table_dir / f"part-{next(_ids)}.parquet")
    return str(folder)


def create_data_dir(folder: Path, **tables: list[dict]) -> str:
    """Create a data directory with all input tables. Omitted tables are empty, except for ``code_lists``."""
    return add_files(
        folder,
        **{
            **{name: [] for name in INPUT_SCHEMAS},
            "code_lists": code_lists(),
            **tables,
        },
    )
