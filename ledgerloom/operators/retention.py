"""Net revenue retention and churn, computed from customer-level billings."""

from pyspark.sql import DataFrame

from ledgerloom.functions.formulas import derive, summarize
from ledgerloom.functions.timeline import Timeline
from ledgerloom.operators.ledger import MONEY_TYPE, subscription_billings
from ledgerloom.vocabulary import ENTITY_KEY

# Bridge components, from a customer's current (``now``) and prior-year (``before``) billings; each is null if inactive.
MOVEMENTS = {
    "opening": "before",
    "won": "if(before IS NULL, now, NULL)",
    "expansion": "if(now > before, now - before, NULL)",
    "contraction": "if(now < before, before - now, NULL)",
    "lost": "if(now IS NULL, before, NULL)",
    "closing": "now",
}
COUNTED_MOVEMENTS = ("opening", "won", "lost", "closing")


def customer_retention(entries: DataFrame) -> DataFrame:
    """Build a year-over-year billings bridge for every quarter from an entity's first subscription entry to its last.

    A customer is active in a quarter if its billings, net of credit notes, are positive. Customer rows are only
    shuffled by aggregations, so neither a large entity nor a large customer causes task skew.
    """
    billings = derive(
        subscription_billings(entries),
        period="year(posting_date) * 4 + quarter(posting_date) - 1",
    )
    customer_quarter_key = (*ENTITY_KEY, "customer_id", "period")
    customer_billings = summarize(
        billings, customer_quarter_key, billing="if(sum(amount) > 0, sum(amount), NULL)"
    )
    stack_expr = """stack(2, period, true, billing, NULL, period + 4, false, NULL, billing)
        AS (period, booked, now, before)"""
    yoy_billings = summarize(
        customer_billings.selectExpr(*ENTITY_KEY, "customer_id", stack_expr),
        customer_quarter_key,
        booked="any(booked)",
        now="max(now)",
        before="max(before)",
    )
    sum_exprs = {name: f"sum({movement})" for name, movement in MOVEMENTS.items()}
    count_exprs = {
        f"{name}_customers": f"count({MOVEMENTS[name]})" for name in COUNTED_MOVEMENTS
    }
    quarterly = summarize(
        yoy_billings,
        (*ENTITY_KEY, "period"),
        booked="any(booked)",
        **sum_exprs,
        **count_exprs,
    )

    timeline = Timeline(ENTITY_KEY, "period")
    with_gaps = derive(
        quarterly,
        last_booked=timeline.overall("max(if(booked, period, NULL))"),
        empty_quarters=f"coalesce(lead(period) {timeline.over()} - period - 1, 0)",
    )
    gap_filled = derive(with_gaps, later="explode(sequence(0, empty_quarters))").filter(
        "period + later <= last_booked"
    )
    bridge = gap_filled.selectExpr(
        *ENTITY_KEY,
        "concat((period + later) div 4, '-Q', (period + later) % 4 + 1) AS quarter",
        *(
            f"cast(if(later = 0, coalesce({name}, 0), 0) AS {MONEY_TYPE}) AS {name}"
            for name in sum_exprs
        ),
        *(f"if(later = 0, {name}, 0) AS {name}" for name in count_exprs),
    )
    return derive(
        bridge,
        net_retention="try_divide(double(closing - won), double(opening))",
        churn="try_divide(lost_customers, opening_customers)",
    )
