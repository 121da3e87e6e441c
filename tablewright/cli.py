"""Command-line interface: `python -m tablewright <command>`."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tablewright.dialects import DIALECTS
from tablewright.operators.diffs import changed_cells
from tablewright.operators.digests import diff_by_digests
from tablewright.operators.indexes import Index
from tablewright.operators.zones import Layout
from tablewright.plans.deploy import validate
from tablewright.plans.fleet import ACTIONS, Fleet
from tablewright.plans.loading import LoadRules, load_staged
from tablewright.plans.migrations import NewColumn
from tablewright.plans.reconcile import reconcile
from tablewright.plans.schema_changes import CreateIndex, SchemaChangeset
from tablewright.plans.undo import LEDGER, Rollback
from tablewright.plans.violations import ConstraintViolation, require_no_violations
from tablewright.queries.listing import all_queries
from tablewright.session import build_session, create_literal_df
from tablewright.shop import SHOP
from tablewright.sources.indexed import (
    IndexedTable,
    apply_index_layouts,
    refresh_layouts,
)
from tablewright.sources.shop_data import ShopData


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    return options.command(ShopData(spark or build_session(), options.data), options)


def _validate(data: ShopData, options: Namespace) -> int:
    """Validate the changelog without a database. Exits with 1 if any edit is invalid."""
    changelog = validate(data["changelog"], options.now)
    _show(changelog.faults.select("edit_seq", "changeset_no", "rule"), options)
    return 0 if changelog.passed else 1


def _status(data: ShopData, options: Namespace) -> int:
    """Show which changesets are applied, new, altered or due to run again."""
    status_df = _build_fleet(data, options).status(data["changelog"], options.target)
    _show(status_df.orderBy("database_id", "changeset_no"), options)
    return 0


def _run(data: ShopData, options: Namespace) -> int:
    """Preview or deploy the changelog."""
    changelog = validate(data["changelog"], options.now)
    result = _build_fleet(data, options).run(
        changelog, options.action, options.branch, options.target
    )
    print(f"{result.mode} mode, {result.faults.count()} faulty edits left out")
    for database_id, report_df in result.reports.items():
        print(database_id)
        _show(report_df.orderBy(report_df.columns), options)
    return 0


def _add_column(data: ShopData, options: Namespace) -> int:
    """Add a column as a tracked changeset. Exits with 1 if its number was applied with a different definition."""
    fleet = _build_fleet(data, options)
    database_id = options.database_id
    database = (
        fleet.database(database_id) if options.dry_run else fleet.create(database_id)
    )
    if LEDGER not in database:
        print(f"{database_id} has not been created yet")
        return 1
    column = NewColumn(
        options.column,
        options.type,
        options.backfill and expr(options.backfill),
        options.trigger,
    )
    changeset = SchemaChangeset(options.changeset_no, options.table, [column])
    if options.dry_run:
        _show(changeset.preview(database, database_id, options.now), options)
    else:
        changeset.deploy(database, database_id, options.now)
    return _show_status(changeset.status(database, database_id), options)


def _create_index(data: ShopData, options: Namespace) -> int:
    """Build an index as a tracked changeset. Exits with 1 if its number was applied with a different definition."""
    database = _build_fleet(data, options).create(options.database_id)
    changeset = CreateIndex(
        options.changeset_no, Index(options.name, options.table, options.columns)
    )
    changeset.deploy(database, options.database_id, options.now)
    return _show_status(changeset.status(database, options.database_id), options)


def _optimize_layout(data: ShopData, options: Namespace) -> int:
    """Rewrite the tables of one database so that lookups by their declared indexes skip most files."""
    database = _build_fleet(data, options).create(options.database_id)
    if options.refresh:
        print("laid out again:", *refresh_layouts(database))
    else:
        specs = [spec for spec in SHOP if options.table in (None, spec.name)]
        apply_index_layouts(database, {spec.name: Layout.of(spec) for spec in specs})
    return 0


def _find(data: ShopData, options: Namespace) -> int:
    """Show the rows where a column matches any of the given values. Exits with 1 if there are none."""
    table = IndexedTable(
        _build_fleet(data, options).database(options.database_id), options.table
    )
    matched_df = table.equal_to(
        options.column,
        create_literal_df(data.spark, "value string", zip(options.values)),
        "value",
    )
    _show(matched_df, options)
    return 1 if matched_df.isEmpty() else 0


def _rollback(data: ShopData, options: Namespace) -> int:
    """Undo the last changesets of one database. Exits with 1 on a conflict, or if one has no undo record."""
    database = _build_fleet(data, options).database(options.database_id)
    for _ in range(1 if options.dry_run else options.count):
        try:
            rollback = Rollback(database, dialect=DIALECTS[options.dialect])
            print(f"changeset {rollback.changeset_no}")
            if options.dry_run:
                _show(
                    rollback.verdicts()
                    .groupBy("table_name", "column_name", "verdict")
                    .count(),
                    options,
                )
                require_no_violations(rollback.conflicts(), "it cannot be undone")
            else:
                _show(
                    rollback.run(options.now).groupBy("table_name", "action").count(),
                    options,
                )
        except (LookupError, ConstraintViolation) as error:
            print(error)
            if isinstance(error, ConstraintViolation):
                _show(error.rows, options)
            return 1
    return 0


def _compare(data: ShopData, options: Namespace) -> int:
    """Show the rows and cells in which a table differs between two databases. Exits with 1 if there are any."""
    fleet = _build_fleet(data, options)
    before_df, after_df = (
        fleet.database(database_id).read(options.table)
        for database_id in options.database_ids
    )
    key, *columns = before_df.columns
    diff_df = changed_cells(diff_by_digests(before_df, after_df, key), key, columns)
    _show(diff_df, options)
    return 0 if diff_df.isEmpty() else 1


def _reconcile(data: ShopData, options: Namespace) -> int:
    """Sync a replica table with its source and show the key ranges that differed."""
    fleet = _build_fleet(data, options)
    source = fleet.database(options.source_id)
    replica = fleet.database(options.replica_id)
    ranges_df = reconcile(source.read(options.table), replica, options.table)
    _show(ranges_df.dropna(subset="first_bad_key").orderBy("range_start"), options)
    return 0


def _load(data: ShopData, options: Namespace) -> int:
    """Load the staged rows into one database, creating it if absent. Exits with 1 if a strict load fails."""
    database = _build_fleet(data, options).create(options.database_id)
    rules = LoadRules(DIALECTS[options.dialect])
    try:
        result = load_staged(
            database, data["staged_rows"], SHOP, options.now, rules, options.strict
        )
    except ConstraintViolation as violation:
        _show(violation.rows.select("table_name", "staged_id", "rule"), options)
        return 1
    _show(
        result.log.groupBy("table_name", "outcome")
        .count()
        .orderBy("table_name", "outcome"),
        options,
    )
    return 0


def _query(data: ShopData, options: Namespace) -> int:
    """Run a predefined query."""
    result_df = all_queries()[options.name](data.spark, data.path)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        _show(result_df, options)
    return 0


def _build_fleet(data: ShopData, options: Namespace) -> Fleet:
    return Fleet(options.root, data.shop_tables(), data["ledger"])


def _show(df: DataFrame, options: Namespace) -> None:
    df.show(options.show, truncate=40)


def _show_status(status_df: DataFrame, options: Namespace) -> int:
    _show(status_df, options)
    return 0 if status_df.first().state in ("new", "applied") else 1


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tablewright")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    table_names = [spec.name for spec in SHOP]

    def add_command(
        name: str, handler: Callable[[ShopData, Namespace], int], with_root: bool = True
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler, now=datetime.now(timezone.utc))
        subparser.add_argument(
            "--data", required=True, help="the folder with the tables and feeds"
        )
        subparser.add_argument(
            "--now",
            type=datetime.fromisoformat,
            help="the UTC time for defaults and stamps",
        )
        subparser.add_argument(
            "--show", type=int, default=100, help="how many rows to print"
        )
        if with_root:
            subparser.add_argument(
                "--root",
                required=True,
                help="the folder that holds the databases and previews",
            )
        return subparser

    add_command("validate", _validate, with_root=False)

    run_parser = add_command("run", _run)
    run_parser.add_argument(
        "--action",
        choices=ACTIONS,
        default="auto",
        help="auto deploys only from the main branch",
    )
    run_parser.add_argument("--branch", help="the branch that the changelog comes from")
    for subparser in (run_parser, add_command("status", _status)):
        subparser.add_argument(
            "--target",
            default="all",
            help="all, a platform such as mysql, or one database id",
        )

    add_column_parser = add_command("add-column", _add_column)
    add_column_parser.add_argument("database_id")
    add_column_parser.add_argument("changeset_no", type=int)
    add_column_parser.add_argument("table", choices=table_names)
    add_column_parser.add_argument("column")
    add_column_parser.add_argument("type", help="a Spark SQL type")
    backfill_group = add_column_parser.add_mutually_exclusive_group()
    backfill_group.add_argument(
        "--backfill", help="a SQL expression that fills the existing rows"
    )
    backfill_group.add_argument(
        "--trigger", help="a SQL expression that also fills every row written later"
    )
    add_column_parser.add_argument(
        "--dry-run", action="store_true", help="only show the table as it would be"
    )

    index_parser = add_command("create-index", _create_index)
    index_parser.add_argument("database_id")
    index_parser.add_argument("changeset_no", type=int)
    index_parser.add_argument("name")
    index_parser.add_argument("table", choices=table_names)
    index_parser.add_argument("columns", nargs="+", metavar="column")

    layout_parser = add_command("lay-out", _optimize_layout)
    layout_parser.add_argument("database_id")
    scope_group = layout_parser.add_mutually_exclusive_group()
    scope_group.add_argument("--table", choices=table_names, help="only this table")
    scope_group.add_argument(
        "--refresh",
        action="store_true",
        help="only the tables whose layout later writes have worn",
    )

    find_parser = add_command("find", _find)
    find_parser.add_argument("database_id")
    find_parser.add_argument("table", help="a table or an index")
    find_parser.add_argument("column")
    find_parser.add_argument("values", nargs="+", metavar="value")

    rollback_parser = add_command("rollback", _rollback)
    rollback_parser.add_argument("database_id")
    rollback_parser.add_argument(
        "--count", type=int, default=1, help="how many changesets to undo"
    )
    rollback_parser.add_argument(
        "--dry-run",
        action="store_true",
        help="only show what undoing the last one would do",
    )

    compare_parser = add_command("compare", _compare)
    compare_parser.add_argument("table", choices=table_names)
    compare_parser.add_argument("database_ids", nargs=2, metavar="database_id")

    reconcile_parser = add_command("reconcile", _reconcile)
    reconcile_parser.add_argument("table", choices=table_names)
    reconcile_parser.add_argument("source_id")
    reconcile_parser.add_argument("replica_id")

    load_parser = add_command("load", _load)
    load_parser.add_argument("database_id")
    load_parser.add_argument(
        "--strict", action="store_true", help="load nothing if any row is rejected"
    )
    for subparser in (rollback_parser, load_parser):
        subparser.add_argument(
            "--dialect",
            choices=DIALECTS,
            default="postgres",
            help="whose rules and triggers apply",
        )

    query_parser = add_command("query", _query, with_root=False)
    query_parser.add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query_parser.add_argument(
        "--output", help="a new folder for the whole result as Parquet"
    )
    return parser
