"""Tests for the shuffle, memory and storage footprint of the large jobs. All companies and figures are synthetic."""

import gzip
import random
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import broadcast

from ledgerloom.jobs import gold, incremental, warehouse
from ledgerloom.operators.joins import split_by_keys
from ledgerloom.operators.monthly import current_rows, fill_with_projection
from ledgerloom.plans import growth
from ledgerloom.queries import planning
from ledgerloom.sources.outputs import OutputFolder
from ledgerloom.sources.tables import read_table
from ledgerloom.vocabulary import MEASURES, PLAN_MONTHS
from tests import rows
from tests.compare import assert_same_rows
from tests.costs import StageMetrics, collect_stage_metrics, without_broadcasts

ENTITIES = range(1, 11)
WHAT_IFS = "abcd"
SUBMITTED_MONTHS = 24
PROJECTED_ROW_COUNT = len(ENTITIES) * (len(WHAT_IFS) + 1) * PLAN_MONTHS


@pytest.fixture(scope="module")
def group_dir(tmp_path_factory) -> str:
    submissions = [
        rows.submission(month, entity_id=entity, revenue=month + 1)
        for entity in ENTITIES
        for month in range(SUBMITTED_MONTHS)
    ]
    return rows.create_data_dir(
        tmp_path_factory.mktemp("group"),
        monthly_financials=submissions,
        entity_assumptions=[rows.entity(entity) for entity in ENTITIES],
        geo_assumptions=[
            rows.geo("na", 1, 12, entity_id=entity) for entity in ENTITIES
        ],
        function_assumptions=[
            rows.function("research", 10, 0.1, 1200, 0.5, entity) for entity in ENTITIES
        ],
        scenario_library=[rows.scenario_row(code) for code in WHAT_IFS],
    )


@pytest.fixture(scope="module")
def built(
    spark, group_dir, tmp_path_factory
) -> tuple[OutputFolder, list[StageMetrics]]:
    """Build the warehouse and return its output folder with the stage metrics for the gold table write."""
    output = OutputFolder(spark, tmp_path_factory.mktemp("warehouse"))
    stages = []

    def write_gold_with_metrics(*args, **kwargs):
        stages.extend(
            collect_stage_metrics(spark, lambda: gold.write_gold(*args, **kwargs))
        )
        return gold.read_gold(output)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(warehouse, "write_gold", write_gold_with_metrics)
        warehouse.build_warehouse(output, group_dir)
    return output, stages


def test_gold_write_does_not_shuffle_projected_rows(built):
    output, stages = built
    assert (
        gold.read_gold(output).filter("submission_id IS NULL").count()
        == PROJECTED_ROW_COUNT
    )
    assert 0 < sum(stage.shuffled_rows for stage in stages) < PROJECTED_ROW_COUNT / 2


def test_gold_parquet_uses_zstd_and_csv_export_uses_gzip(built):
    output, _ = built
    csv_parts = [
        gzip.decompress(file.read_bytes())
        for file in Path(output.path(gold.GOLD_CSV)).glob("*/part-*")
    ]
    assert all(part.startswith(b"submission_id,entity_id,") for part in csv_parts)
    assert (
        sum(part.count(b"\n") - 1 for part in csv_parts)
        == PROJECTED_ROW_COUNT + len(ENTITIES) * SUBMITTED_MONTHS
    )
    parquet_metadata = map(
        pq.read_metadata, Path(output.path(gold.GOLD)).glob("*/part-*")
    )
    assert {
        metadata.row_group(0).column(0).compression for metadata in parquet_metadata
    } == {"ZSTD"}


@pytest.mark.parametrize("bits", [1, 100, 2**24])
def test_split_by_keys_has_no_false_negatives_at_any_bitmap_size(spark, bits):
    df = spark.range(600).selectExpr("id", "nullif(id % 300, 7) AS key")
    keys_df = spark.range(20).selectExpr("int(nullif(id, 7)) AS key")
    candidate_ids, unmatched_ids = (
        [row.id for row in part.collect()]
        for part in split_by_keys(df, keys_df, ["key"], bits)
    )
    assert sorted(candidate_ids + unmatched_ids) == list(range(600))
    assert {*range(20), *range(300, 320)} <= set(candidate_ids)
    assert len(candidate_ids) <= 40 + 2 * 560 * 20 / bits


def test_compaction_and_refresh_do_not_shuffle_unchanged_rows(
    spark, group_dir, built, tmp_path
):
    output = OutputFolder(spark, shutil.copytree(built[0].root, tmp_path / "warehouse"))
    batch_df = rows.create_df(
        spark, "monthly_financials", [rows.submission(24, "base_plan", revenue=9)]
    )
    gold.merge_submissions(output, batch_df)
    rates_df = read_table(spark, group_dir, "function_assumptions")
    compaction_stages = collect_stage_metrics(
        spark, lambda: gold.gold_table(output).compact(output)
    )
    refresh_stages = collect_stage_metrics(
        spark, lambda: incremental.refresh_stale_outputs(output, rates_df)
    )

    tables = warehouse.read_warehouse(output)
    gold_df, fact_pl_df = (
        tables[name].filter("quarter = '2026-Q1'") for name in (gold.GOLD, "fact_pl")
    )
    assert gold_df.filter("revenue = 9").count() == 1
    assert (
        sum(stage.shuffled_rows for stage in compaction_stages) < gold_df.count() / 10
    )
    assert sum(stage.shuffled_rows for stage in refresh_stages) < fact_pl_df.count() / 2


def test_headcount_facts_shuffle_only_if_rates_exceed_broadcast_limit(
    spark, group_dir, built, tmp_path, monkeypatch
):
    session = without_broadcasts(spark)
    source = OutputFolder(session, built[0].root)
    output = OutputFolder(session, tmp_path)
    dimensions = {
        name: broadcast(dim_df)
        for name, dim_df in warehouse.read_dimensions(source).items()
    }
    inputs = (
        gold.read_gold(source),
        dimensions,
        read_table(session, group_dir, "function_assumptions"),
    )

    def write_and_count_shuffled_rows(name: str) -> int:
        facts_df = warehouse.build_quarterly_outputs(*inputs)["fact_headcount"]
        stages = collect_stage_metrics(
            spark, lambda: warehouse.write_by_quarter(output, name, facts_df)
        )
        return sum(stage.shuffled_rows for stage in stages)

    assert write_and_count_shuffled_rows("few") == 0
    monkeypatch.setattr(warehouse, "BROADCAST_RATES", len(ENTITIES) - 1)
    assert write_and_count_shuffled_rows("many") > PROJECTED_ROW_COUNT
    assert_same_rows(output.read("few"), output.read("many"))


def test_shuffles_full_rows_only_for_restated_months(spark, tmp_path):
    random_value = random.Random(1).random
    originals = [
        rows.submission(month, **{measure: random_value() for measure in MEASURES})
        for month in range(600)
    ]
    restated = rows.submission(5, revenue=1)
    data_dir = rows.create_data_dir(
        tmp_path, monthly_financials=[restated, *originals, restated, originals[9]]
    )
    submissions_df = read_table(spark, data_dir, "monthly_financials")
    current_df = fill_with_projection(submissions_df, submissions_df.limit(0))
    measure_bytes = len(originals) * len(MEASURES) * 8
    assert (
        sum(
            stage.shuffled_bytes
            for stage in collect_stage_metrics(spark, current_df.collect)
        )
        < measure_bytes / 5
    )
    assert_same_rows(current_df, current_rows(submissions_df))


def test_compound_growth_scales_tasks_with_series_count_without_shuffling_months(
    spark, group_dir, monkeypatch
):
    expected_count = len(ENTITIES) * 2 * len(WHAT_IFS) * PLAN_MONTHS
    monkeypatch.setattr(growth, "LEVELS_PER_TASK", PLAN_MONTHS)
    growth_df = planning.compound_growth(without_broadcasts(spark), group_dir)
    collected_rows = []
    stages = collect_stage_metrics(
        spark, lambda: collected_rows.extend(growth_df.collect())
    )
    assert len(collected_rows) == expected_count
    assert stages[-1].tasks >= expected_count / PLAN_MONTHS
    assert sum(stage.shuffled_rows for stage in stages) < expected_count / 2
