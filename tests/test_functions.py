"""Tests for number formats, templates, periods and timeline windows."""

from datetime import date
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.functions.formatting import STYLES, extract_figure_expressions, render
from ledgerloom.functions.formulas import derive, quoted
from ledgerloom.functions.periods import (
    month_from_number,
    month_number,
    with_period_columns,
    quarter_start,
    shift_quarter,
)
from ledgerloom.functions.timeline import Timeline
from tests import styles
from tests.compare import column, records


def test_number_formats_match_python_rounding(spark):
    rng = Random(1)
    edge_cases = [
        0.0,
        1e-13,
        1e-12,
        0.009,
        0.01,
        0.0005,
        0.005,
        0.125,
        999_999.5,
        1e6,
        999.5e6,
        1e9,
        2.675e9,
        1.2345e13,
    ]
    rounding_ties = [
        (step + 0.5) * unit
        for step in range(200)
        for unit in (0.001, 0.01, 1, 1e6, 1e7)
    ]
    random_values = [rng.random() * 10 ** rng.randint(-5, 13) for _ in range(5000)]
    values = [
        None,
        *(
            sign * value
            for value in edge_cases + rounding_ties + random_values
            for sign in (1.0, -1.0)
        ),
    ]
    formatters = {
        "money": styles.money,
        "card": styles.card,
        "percent": styles.percent,
        "signed_percent": lambda ratio: styles.percent(ratio, "+.1f"),
        "whole_percent": lambda ratio: styles.percent(ratio, ".0f"),
        "whole": styles.whole,
    }
    formatted_df = derive(
        spark.createDataFrame(pa.table({"x": values})),
        **{style: STYLES[style]("x") for style in formatters},
    )
    for row in records(formatted_df):
        assert row == {
            "x": row["x"],
            **{style: formatter(row["x"]) for style, formatter in formatters.items()},
        }


def test_renders_template_and_extracts_figures(spark):
    template = (
        "{name}'s revenue: {revenue:money}\n({growth:signed_percent}, 100% \\ ${{x}})"
    )
    df = spark.sql("SELECT 'Zoë' AS name, 9.75e9 AS revenue, double(NULL) AS growth")
    text, *figures = df.selectExpr(
        render(template), *extract_figure_expressions(template)
    ).first()
    assert text == "Zoë's revenue: $9.75B\n(—, 100% \\ ${x})"
    assert figures == ["$9.75B", "—"]


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text("'\"\\${}%_\n\r;-/*u0041é📉"), min_size=20, max_size=20))
def test_quoted_sql_literals_round_trip(spark, texts):
    assert list(spark.range(1).selectExpr(*map(quoted, texts)).first()) == texts


def test_period_labels_do_not_depend_on_the_time_zone(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    periods_df = with_period_columns(
        session.sql("SELECT DATE '2025-07-01' AS month_start")
    )
    row = derive(
        periods_df, again=month_from_number(month_number("month_start"))
    ).first()
    assert tuple(row) == (
        date(2025, 7, 1),
        20250701,
        2025,
        "2025-Q3",
        7,
        "2025-07",
        date(2025, 7, 1),
    )


def test_quarter_arithmetic():
    assert [shift_quarter("2025-Q1", offset) for offset in (-5, -1, 3, 4)] == [
        "2023-Q4",
        "2024-Q4",
        "2025-Q4",
        "2026-Q1",
    ]
    assert quarter_start("2025-Q4") == date(2025, 10, 1)
    with pytest.raises(ValueError, match="like 2025-Q3"):
        quarter_start("Q1 2025")


def test_timeline_windows(spark):
    df = spark.sql(
        "FROM VALUES ('a', 1, 10D), ('a', 2, 20D), ('a', 4, 40D), ('b', 5, 1D) AS t(key, period, x)"
    )
    timeline = Timeline(["key"], "period")
    result_df = derive(
        df, prior=timeline.prior("x", 1), change=timeline.change("x", opening="4")
    )
    assert column(result_df, "prior", "period") == [None, 10, None, None]
    assert column(result_df, "change", "period") == [6, 10, 20, -3]
