"""Streaming ledger aggregations: monthly running totals and quarterly variance against plan.

Streaming state holds only the entry IDs used for deduplication. Each micro-batch writes totals for new entries only.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from ledgerloom.functions.formulas import derive, in_list_expr, summarize
from ledgerloom.operators.ledger import MONEY_TYPE, classify_entries
from ledgerloom.operators.monthly import track_slice, with_quarter
from ledgerloom.session import run_concurrently
from ledgerloom.sources.outputs import OutputFolder
from ledgerloom.sources.quarterly import QuarterlyTable
from ledgerloom.sources.schemas import double_columns
from ledgerloom.streaming.runner import read_maintained_table, run_stream
from ledgerloom.vocabulary import (
    BASE_PLAN,
    ENTITY_MONTH_KEY,
    ENTITY_QUARTER_KEY,
    REVENUE_STREAMS,
)

REJECTED_STREAM_ENTRIES = "quarantine/streamed_entries"
PLANNED_QUARTERS = "planned_quarters"
ENTRY_COLUMNS = ("entry_id", "entity_id", "posting_date", "account_code", "amount")
TRACKED_ACCOUNTS = (*REVENUE_STREAMS, "marketing_spend", "sbc", "capex")
MONTH_ACCOUNT = (*ENTITY_MONTH_KEY, "quarter", "account")
QUARTER_ACCOUNT = (*ENTITY_QUARTER_KEY, "account")
PLAN_VARIANCE_EXPRS = {
    "variance": "double(booked) - plan",
    "attainment": "try_divide(double(booked), plan)",
}


def _aggregate_batches(
    layers: DataFrame, keys: Sequence[str], **figures: str
) -> DataFrame:
    """Aggregate compacted rows and new batches. Each key's compacted ``batch_id`` prevents double counting."""
    last_compacted_batch = (
        f"max(if(compacted, batch_id, -1)) OVER (PARTITION BY {', '.join(keys)})"
    )
    deduped_df = derive(layers, last_held=last_compacted_batch).filter(
        "compacted OR batch_id > last_held"
    )
    return summarize(deduped_df, keys, **figures, batch_id="max(batch_id)")


def _aggregate_with_plan_variance(layers: DataFrame) -> DataFrame:
    return derive(
        _aggregate_batches(
            layers, QUARTER_ACCOUNT, booked="sum(booked)", plan="max_by(plan, batch_id)"
        ),
        **PLAN_VARIANCE_EXPRS,
    )


LEDGER_TOTALS = QuarterlyTable(
    name="ledger_totals",
    columns={
        "entity_id": "bigint",
        "month_start": "date",
        "account": "string",
        "amount": MONEY_TYPE,
        "entries": "bigint",
        "last_posting_date": "date",
        "quarter": "string",
    },
    resolve=partial(
        _aggregate_batches,
        keys=MONTH_ACCOUNT,
        amount="sum(amount)",
        entries="sum(entries)",
        last_posting_date="max(last_posting_date)",
    ),
)
PLAN_TRACKING = QuarterlyTable(
    name="plan_tracking",
    columns={
        "entity_id": "bigint",
        "quarter": "string",
        "account": "string",
        "booked": MONEY_TYPE,
        **double_columns("plan", *PLAN_VARIANCE_EXPRS),
    },
    resolve=_aggregate_with_plan_variance,
)


def maintain_ledger_totals(
    output: OutputFolder, entries: DataFrame, every: str | None = None
) -> DataFrame:
    """Maintain exact totals per entity, month and account from a ledger stream, quarantining invalid entries."""

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        classified_df = classify_entries(batch_df)
        rejected_df = classified_df.filter("reason IS NOT NULL").select(
            *ENTRY_COLUMNS, "reason"
        )
        valid_df = with_quarter(classified_df.filter("reason IS NULL"))
        totals_df = summarize(
            valid_df,
            MONTH_ACCOUNT,
            amount="sum(amount)",
            entries="count(*)",
            last_posting_date="max(posting_date)",
        )
        run_concurrently(
            output.spark,
            lambda: output.append_batch(REJECTED_STREAM_ENTRIES, rejected_df, batch_id),
            lambda: LEDGER_TOTALS.append(output, totals_df, batch_id),
        )

    deduped_df = entries.select(*ENTRY_COLUMNS).dropDuplicates(["entry_id"])
    run_stream(output, LEDGER_TOTALS.name, deduped_df, handle_batch, every)
    return read_maintained_table(output, LEDGER_TOTALS).drop("quarter")


def maintain_plan_tracking(
    output: OutputFolder,
    entries: DataFrame,
    monthly_df: DataFrame,
    every: str | None = None,
) -> DataFrame:
    """Track quarterly booked amounts against the base plan in the static ``monthly_df``.

    The plan is aggregated and materialized once at startup rather than for every micro-batch.
    """
    sum_exprs = {account: f"sum({account})" for account in TRACKED_ACCOUNTS}
    quarterly_df = summarize(
        with_quarter(track_slice(monthly_df, [BASE_PLAN])),
        ENTITY_QUARTER_KEY,
        **sum_exprs,
    )
    plan_df = output.write(
        PLANNED_QUARTERS,
        quarterly_df.unpivot(
            list(ENTITY_QUARTER_KEY), list(sum_exprs), "account", "plan"
        ),
    )

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        booked_df = summarize(
            with_quarter(batch_df), QUARTER_ACCOUNT, booked="sum(amount)"
        )
        variance_df = derive(
            booked_df.join(plan_df, list(QUARTER_ACCOUNT), "left"),
            **PLAN_VARIANCE_EXPRS,
        )
        PLAN_TRACKING.append(output, variance_df, batch_id)

    valid_df = classify_entries(entries).filter(
        f"reason IS NULL AND {in_list_expr('account', TRACKED_ACCOUNTS)}"
    )
    deduped_df = valid_df.select(
        "entry_id", *ENTITY_MONTH_KEY, "account", "amount"
    ).dropDuplicates(["entry_id"])
    run_stream(output, PLAN_TRACKING.name, deduped_df, handle_batch, every)
    return read_maintained_table(output, PLAN_TRACKING)
