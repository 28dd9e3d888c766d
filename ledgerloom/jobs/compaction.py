"""Compact the batches appended by merges and streams into their base tables."""

from ledgerloom.jobs.gold import gold_table, recluster_gold
from ledgerloom.sources.outputs import OutputFolder
from ledgerloom.streaming.kpis import QUARTER_KPIS
from ledgerloom.streaming.ledger import LEDGER_TOTALS, PLAN_TRACKING


def compact_tables(output: OutputFolder) -> dict[str, list[str]]:
    """Compact every updated table in the output folder, and return the quarters rewritten in each.

    Compaction restores read performance and lets external tools see the current rows in each table's own directory.
    Run it only while no merge or stream is writing to the folder.
    """
    tables = (gold_table(output), QUARTER_KPIS, LEDGER_TOTALS, PLAN_TRACKING)
    rewritten_quarters = {
        table.name: table.compact(output)
        for table in tables
        if output.was_started(table.name)
    }
    recluster_gold(output)
    return rewritten_quarters
