"""Tests for auditing tables against declared constraints. All violations in the test data are intentional."""

import pytest

from ledgerloom.operators.constraints import (
    ForeignKey,
    NotNull,
    Unique,
    audit_constraints,
    find_violating_values,
)
from tests.costs import collect_stage_metrics

RULES = [
    NotNull("shops", "null_key", ("shop",)),
    Unique("shops", "repeated_key", ("shop",)),
    Unique("sales", "repeated_key", ("shop", "day")),
    ForeignKey("sales", "orphan_shop", ("shop",), "shops", ("shop",)),
    ForeignKey("sales", "wrong_town", ("shop", "place"), "shops", ("shop", "town")),
    ForeignKey("sales", "orphan_day", ("day",), "days", ("id",)),
    NotNull("sales", "null_shop_or_amount", ("shop", "amount")),
    Unique("days", "repeated_key", ("id",)),
    ForeignKey("days", "orphan_shop", ("id",), "shops", ("shop",)),
]


@pytest.fixture(scope="module")
def tables(spark):
    sales = [(1, 1, "a", 5.0)] * 3 + [
        (2, 1, "a", None),
        (9, 1, None, 1.0),
        (9, 2, "b", 1.0),
    ]
    sales += [(None, 3, "a", 1.0)] * 2
    return {
        "shops": spark.sql(
            "FROM VALUES (1, 'a'), (1, 'a'), (2, 'b'), (NULL, 'c'), (NULL, 'c') AS t(shop, town)"
        ),
        "sales": spark.createDataFrame(
            sales, "shop bigint, day int, place string, amount double"
        ),
        "days": spark.range(0),
    }


def test_audit_counts_violations_per_rule(tables):
    assert {row[:2]: row[2:] for row in audit_constraints(tables, RULES).collect()} == {
        ("shops", "null_key"): (5, 2),
        ("shops", "repeated_key"): (5, 1),
        ("sales", "repeated_key"): (8, 2),
        ("sales", "orphan_shop"): (8, 2),
        ("sales", "wrong_town"): (8, 2),
        ("sales", "orphan_day"): (8, 8),
        ("sales", "null_shop_or_amount"): (8, 3),
        ("days", "repeated_key"): (0, 0),
        ("days", "orphan_shop"): (0, 0),
    }


def test_find_violating_values_returns_duplicates_orphans_and_nulls(tables):
    duplicates, orphans, nulls = (
        set(find_violating_values(tables, RULES[index]).collect())
        for index in (2, 3, 6)
    )
    assert (duplicates, orphans, nulls) == (
        {(1, 1, 2)},
        {(9, 2)},
        {(2, None, 1), (None, 1, 2)},
    )


def test_audit_scans_table_once_plus_once_per_unique_key(
    spark, tables, tmp_path, capsys
):
    tables["sales"].write.parquet(str(tmp_path / "sales"))
    audit_constraints(
        tables | {"sales": spark.read.parquet(str(tmp_path / "sales"))}, RULES
    ).explain()
    assert capsys.readouterr().out.count("FileScan") == 2


def test_audit_rejects_missing_columns_and_duplicate_rule_names(tables):
    with pytest.raises(ValueError, match="not there: sales.till, tills.id"):
        audit_constraints(
            tables, [ForeignKey("sales", "orphan_till", ("till",), "tills", ("id",))]
        )
    with pytest.raises(ValueError, match="two of one name"):
        audit_constraints(tables, RULES * 2)


def test_uniqueness_check_does_not_shuffle_every_row(spark):
    cells_df = spark.range(17_000, numPartitions=2).selectExpr(
        "id div 17 AS month", "int(id % 17) AS account"
    )
    audit_df = audit_constraints(
        {"cells": cells_df}, [Unique("cells", "repeated_key", ("month", "account"))]
    )
    assert (
        sum(
            stage.shuffled_rows
            for stage in collect_stage_metrics(spark, audit_df.collect)
        )
        < 1100
    )
    assert audit_df.collect() == [("cells", "repeated_key", 17_000, 0)]


def test_duplicate_counts_are_exact_for_integer_and_string_keys(spark):
    keys = [-(2**63), -65, -64, -1, 0, 1, 31, 32, 63, 64, 2**32, 2**63 - 1]
    df = spark.createDataFrame(
        [(key,) for key in (*keys, *keys[::3], 63, 63, None, None)], "number bigint"
    )
    df = df.selectExpr("number", "string(number) AS text")
    audit_df = audit_constraints(
        {"keys": df}, [Unique("keys", name, (name,)) for name in df.columns]
    )
    assert {row.rule: row.violations for row in audit_df.collect()} == {
        "number": 6,
        "text": 6,
    }
