"""The command line: list and run queries, ask a question, print a stored report, or query and maintain a warehouse."""

import argparse
import inspect
import json
from collections.abc import Sequence
from itertools import groupby
from typing import Any

from pyspark.sql import SparkSession

from ledgerloom.jobs.compaction import compact_tables
from ledgerloom.jobs.gold import cluster_gold
from ledgerloom.jobs.publishing import find_report
from ledgerloom.jobs.warehouse import read_warehouse, register_views
from ledgerloom.narration.answers import answer_questions
from ledgerloom.narration.intents import classify_intent
from ledgerloom.narration.reports import REPORT_KINDS
from ledgerloom.operators.constraints import audit_constraints, find_violating_values
from ledgerloom.operators.star import STAR_RULES
from ledgerloom.queries.catalog import discover_queries
from ledgerloom.queries.inputs import (
    FORECASTS_SETTING,
    WAREHOUSE_SETTING,
    current_months,
    load_stored_forecasts,
)
from ledgerloom.session import build_session
from ledgerloom.sources.outputs import OutputFolder
from ledgerloom.sources.schemas import INPUT_SCHEMAS
from ledgerloom.sources.tables import create_literal_table


def main(argv: Sequence[str] | None = None) -> None:
    """Parse arguments and run the selected subcommand. Cluster settings come from ``spark-submit``."""
    parser = argparse.ArgumentParser(prog="ledgerloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list the queries").set_defaults(command=_list)

    input_args = argparse.ArgumentParser(add_help=False)
    input_args.add_argument("--data", required=True, help="folder of input tables")
    input_args.add_argument(
        "--warehouse",
        help="analyse this built warehouse's gold table instead of the submissions",
    )
    input_args.add_argument(
        "--forecasts", help="take outlooks from the forecast store in this folder"
    )

    run = subparsers.add_parser("run", parents=[input_args], help="run a query")
    run.set_defaults(command=_run)
    run.add_argument("query", choices=discover_queries(), metavar="query")
    run.add_argument(
        "--output",
        help="folder for the query's outputs; its result goes to results/<query>",
    )
    run.add_argument(
        "--format",
        choices=("parquet", "csv", "json"),
        default="parquet",
        help="format of that result",
    )
    run.add_argument(
        "--set",
        type=_parameter,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter",
    )
    run.add_argument("--show", type=int, default=20, help="rows to print")

    ask = subparsers.add_parser(
        "ask", parents=[input_args], help="answer one finance question"
    )
    ask.set_defaults(command=_ask)
    ask.add_argument("question")
    ask.add_argument("--entity", type=int, required=True)
    ask.add_argument("--quarter")

    report = subparsers.add_parser("report", help="print one stored report")
    report.set_defaults(command=_report)
    report.add_argument("kind", choices=REPORT_KINDS)
    report.add_argument(
        "--output",
        required=True,
        help="folder that report_pack or full_refresh wrote to",
    )
    report.add_argument("--entity", type=int, required=True)
    report.add_argument("--quarter", required=True)

    compact = subparsers.add_parser(
        "compact", help="fold the batches of merges and streams into their tables"
    )
    compact.set_defaults(command=_compact)
    compact.add_argument(
        "--output", required=True, help="folder that the merges or streams wrote to"
    )

    warehouse_args = argparse.ArgumentParser(add_help=False)
    warehouse_args.add_argument(
        "--output", required=True, help="folder of a built warehouse"
    )

    sql = subparsers.add_parser(
        "sql", parents=[warehouse_args], help="run SQL on the gold table and the star"
    )
    sql.set_defaults(command=_sql)
    sql.add_argument("statement")
    sql.add_argument("--show", type=int, default=20, help="rows to print")

    audit = subparsers.add_parser(
        "audit",
        parents=[warehouse_args],
        help="fail if the star breaks a rule, and show where",
    )
    audit.set_defaults(command=_audit)

    cluster = subparsers.add_parser(
        "cluster",
        parents=[warehouse_args],
        help="store gold by scenario and entity, for analyses",
    )
    cluster.set_defaults(command=_cluster)
    cluster.add_argument(
        "--buckets",
        type=int,
        help="buckets of entities; by default the shuffle partitions",
    )

    arguments = parser.parse_args(argv)
    arguments.command(arguments)


def _parameter(text: str) -> tuple[str, Any]:
    """Parse ``name=value``, decoding the value as JSON and falling back to a plain string."""
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _create_session(
    job_name: str, warehouse: str | None = None, forecasts: str | None = None
) -> SparkSession:
    folders = {WAREHOUSE_SETTING: warehouse, FORECASTS_SETTING: forecasts}
    return build_session(
        f"ledgerloom {job_name}",
        {setting: folder for setting, folder in folders.items() if folder},
    )


def _list(_: argparse.Namespace) -> None:
    for module, queries in groupby(
        discover_queries().values(),
        key=lambda query: query.__module__.rpartition(".")[2],
    ):
        print(module)
        for query in queries:
            print(f"  {query.__name__:<26} {inspect.getdoc(query).splitlines()[0]}")


def _run(arguments: argparse.Namespace) -> None:
    query = discover_queries()[arguments.query]
    parameters = dict(arguments.set)
    allowed_parameters = list(inspect.signature(query).parameters)[2:]
    if not parameters.keys() <= set(allowed_parameters):
        raise SystemExit(
            f"{arguments.query} takes these parameters: {', '.join(allowed_parameters) or 'none'}"
        )
    if "output_dir" in allowed_parameters:
        parameters.setdefault("output_dir", arguments.output)

    spark = _create_session(arguments.query, arguments.warehouse, arguments.forecasts)
    result = query(spark, arguments.data, **parameters)
    if arguments.output:
        output = OutputFolder(spark, arguments.output)
        result = output.write(
            f"results/{arguments.query}", result, file_format=arguments.format
        )
    result.show(arguments.show, truncate=40)


def _ask(arguments: argparse.Namespace) -> None:
    spark = _create_session("ask", arguments.warehouse, arguments.forecasts)
    question = {
        "entity_id": arguments.entity,
        "fiscal_quarter": arguments.quarter,
        "question": arguments.question,
    }
    classified = classify_intent(
        create_literal_table(
            spark, INPUT_SCHEMAS["finance_questions"], [{"question_id": 1, **question}]
        )
    )
    monthly = current_months(spark, arguments.data).filter(
        f"entity_id = {arguments.entity}"
    )
    print(
        answer_questions(classified, monthly, load_stored_forecasts(monthly))
        .first()
        .answer
    )


def _report(arguments: argparse.Namespace) -> None:
    output = OutputFolder(_create_session("report"), arguments.output)
    try:
        print(find_report(output, arguments.kind, arguments.quarter, arguments.entity))
    except LookupError as error:
        raise SystemExit(str(error)) from error


def _compact(arguments: argparse.Namespace) -> None:
    for table, quarters in compact_tables(
        OutputFolder(_create_session("compact"), arguments.output)
    ).items():
        print(f"{table}: {', '.join(quarters) or 'nothing to do'}")


def _sql(arguments: argparse.Namespace) -> None:
    spark = _create_session("sql")
    register_views(OutputFolder(spark, arguments.output))
    spark.sql(arguments.statement).show(arguments.show, truncate=40)


def _audit(arguments: argparse.Namespace) -> None:
    tables = read_warehouse(OutputFolder(_create_session("audit"), arguments.output))
    failed_rules = (
        audit_constraints(tables, STAR_RULES)
        .filter("violations > 0")
        .select("table_name", "rule")
        .collect()
    )
    for rule in STAR_RULES:
        if (rule.table, rule.name) in failed_rules:
            print(f"{rule.table} breaks {rule.name}:")
            find_violating_values(tables, rule).orderBy(
                "violations", ascending=False
            ).show(5)
    if failed_rules:
        raise SystemExit(f"{len(failed_rules)} of {len(STAR_RULES)} rules are broken")
    print(f"All {len(STAR_RULES)} rules hold")


def _cluster(arguments: argparse.Namespace) -> None:
    cluster_gold(
        OutputFolder(_create_session("cluster"), arguments.output), arguments.buckets
    )
