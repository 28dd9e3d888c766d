"""Define and audit unique, not-null and foreign-key constraints on stored tables, which Parquet cannot enforce.

However many rules a table has, it is scanned once for its not-null and foreign-key rules together and once for each
unique key, and only the referenced columns are read. Counts are partially aggregated within each task, so the join to
the parent tables gets one row per distinct key, regardless of skew.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

from ledgerloom.functions.formulas import array_expr, derive, quoted, record, summarize
from ledgerloom.sources.tables import create_literal_table

Tables = Mapping[str, DataFrame]
RULE_KEY = ("table_name", "rule")
COUNT_AGGREGATES = {
    "rows_checked": "sum(rows_checked)",
    "violations": "sum(violations)",
}


@dataclass(frozen=True)
class Rule:
    """A constraint on ``columns`` of a ``table``. Its ``name`` must be unique within the table."""

    table: str
    name: str
    columns: tuple[str, ...]

    @property
    def filled(self) -> str:
        """SQL predicate that is true when all of the rule's columns are non-null."""
        return (
            "(" + " AND ".join(f"{column} IS NOT NULL" for column in self.columns) + ")"
        )


class NotNull(Rule):
    """Violated by each row with a null in any of the columns."""


class Unique(Rule):
    """Violated by each row after the first with the same key. As in SQL, rows with a null key column are exempt."""


@dataclass(frozen=True)
class ForeignKey(Rule):
    """Violated by each row whose key columns are all non-null and have no match in ``parent_columns`` of ``parent``.

    Values are compared as strings, so an int matches a bigint.
    """

    parent: str
    parent_columns: tuple[str, ...]


def audit_constraints(tables: Tables, rules: Sequence[Rule]) -> DataFrame:
    """Return ``table_name``, ``rows_checked`` and ``violations`` for every rule, including those that pass.

    A row may violate several rules, and violations never stop the audit. Raises ``ValueError`` if the rules are not
    valid for the tables.
    """
    _validate_rules(tables, rules)
    rules_by_table = {
        rule.table: [other for other in rules if other.table == rule.table]
        for rule in rules
    }
    candidates = reduce(
        DataFrame.union,
        (
            _count_candidate_violations(tables[table], table_rules)
            for table, table_rules in rules_by_table.items()
        ),
    )
    counts = summarize(candidates, (*RULE_KEY, "sought"), **COUNT_AGGREGATES)
    if foreign_keys := [rule for rule in rules if isinstance(rule, ForeignKey)]:
        parent_keys = derive(_parent_keys(tables, foreign_keys), found="true")
        counts = derive(
            counts.join(parent_keys, "sought", "left"),
            violations="if(found, 0, violations)",
        )

    duplicate_counts = (
        _find_unique_violations(tables, rule).selectExpr(
            quoted(rule.table), quoted(rule.name), "0L", "violations"
        )
        for rule in rules
        if isinstance(rule, Unique)
    )
    schema = {
        **dict.fromkeys(RULE_KEY, "string"),
        **dict.fromkeys(COUNT_AGGREGATES, "bigint"),
    }
    zero_counts = [dict(zip(schema, (rule.table, rule.name, 0, 0))) for rule in rules]
    count_dfs = (
        create_literal_table(candidates.sparkSession, schema, zero_counts),
        counts.select(*schema),
        *duplicate_counts,
    )
    return summarize(reduce(DataFrame.union, count_dfs), RULE_KEY, **COUNT_AGGREGATES)


def find_violating_values(tables: Tables, rule: Rule) -> DataFrame:
    """Return the column values that violate a rule, each with its number of ``violations``."""
    counts = summarize(tables[rule.table], rule.columns, violations="count(*)")
    if isinstance(rule, Unique):
        return derive(
            counts.filter(f"{rule.filled} AND violations > 1"),
            violations="violations - 1",
        )
    if isinstance(rule, ForeignKey):
        child_keys = derive(counts.filter(rule.filled), sought=_key(rule, rule.columns))
        return child_keys.join(
            _parent_keys(tables, [rule]), "sought", "left_anti"
        ).drop("sought")
    return counts.filter(f"NOT {rule.filled}")


def _validate_rules(tables: Tables, rules: Sequence[Rule]) -> None:
    if not rules or len({(rule.table, rule.name) for rule in rules}) < len(rules):
        raise ValueError(
            "There must be at least one rule, and no table may have two of one name"
        )
    required = [(rule.table, rule.columns) for rule in rules]
    required += [
        (rule.parent, rule.parent_columns)
        for rule in rules
        if isinstance(rule, ForeignKey)
    ]
    existing = {
        f"{table}.{column}" for table, df in tables.items() for column in df.columns
    }
    if (
        missing := {
            f"{table}.{column}" for table, columns in required for column in columns
        }
        - existing
    ):
        raise ValueError(
            f"The rules name columns that are not there: {', '.join(sorted(missing))}"
        )


def _count_candidate_violations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count candidate violations for all of one table's rules.

    Every non-null foreign key is a candidate until the caller matches its join key, ``sought``, to a parent key.
    """
    fk_columns = {
        column: None
        for rule in rules
        if isinstance(rule, ForeignKey)
        for column in rule.columns
    }
    count_exprs, rule_structs = {}, []
    for index, rule in enumerate(rules):
        is_foreign_key = isinstance(rule, ForeignKey)
        predicate = (
            "false"
            if isinstance(rule, Unique)
            else rule.filled if is_foreign_key else f"NOT {rule.filled}"
        )
        count_exprs[f"faults_{index}"] = f"count_if({predicate})"
        rule_struct = record(
            table_name=quoted(rule.table),
            rule=quoted(rule.name),
            sought=_key(rule, rule.columns) if is_foreign_key else "array('')",
            violations=f"faults_{index}",
        )
        rule_structs.append(rule_struct)
    counts = summarize(df, list(fk_columns), rows_checked="count(*)", **count_exprs)
    return counts.selectExpr("rows_checked", f"inline({array_expr(rule_structs)})")


def _find_unique_violations(tables: Tables, rule: Unique) -> DataFrame:
    """Return rows whose ``violations`` sum to the total for a unique constraint.

    Nearly every key is distinct, so grouping by the key would buffer and shuffle almost every row. If the last key
    column is an integer, each range of 64 consecutive values is grouped instead, with a bitmap recording which occur.
    """
    df, (*leading_columns, last_column) = tables[rule.table], rule.columns
    if not isinstance(df.schema[last_column].dataType, IntegralType):
        return find_violating_values(tables, rule)
    with_word_index = derive(
        df.filter(rule.filled), _word=f"shiftright(bigint({last_column}), 6)"
    )
    distinct_count = f"bit_count(bit_or(shiftleft(1L, int({last_column} & 63))))"
    return summarize(
        with_word_index,
        (*leading_columns, "_word"),
        violations=f"count(*) - {distinct_count}",
    ).filter("violations > 0")


def _parent_keys(tables: Tables, foreign_keys: Sequence[ForeignKey]) -> DataFrame:
    """Return the deduplicated join keys of all referenced parent tables."""
    parents_by_key = {
        _key(rule, rule.parent_columns): tables[rule.parent] for rule in foreign_keys
    }
    return reduce(
        DataFrame.union,
        (
            parent.selectExpr(f"{key} AS sought")
            for key, parent in parents_by_key.items()
        ),
    ).distinct()


def _key(rule: ForeignKey, columns: Sequence[str]) -> str:
    """Build a join key expression prefixed with the parent table and columns, so that one join serves all rules."""
    parent_ref = quoted(f"{rule.parent}({', '.join(rule.parent_columns)})")
    return array_expr([parent_ref, *(f"string({column})" for column in columns)])
