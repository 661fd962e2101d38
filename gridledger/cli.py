"""Load, repair and report on power plant, generator and monthly generation data."""

import inspect
import logging
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gridledger import files
from gridledger.catalog import JOBS, QUERIES, STREAMS
from gridledger.loads import build, refresh
from gridledger.loads.relational import normalise_warehouse
from gridledger.plans.publishing import publish_reports
from gridledger.repairs.links import match_atlas_to_plants, fill_atlas_plant_ids
from gridledger.repairs.overhaul import repair_warehouse
from gridledger.schemas import INPUT_TABLES, TABLES
from gridledger.session import LOAD_SETTINGS, start_session
from gridledger.sizes import compute_bucket_count
from gridledger.sources.csv_files import write_csv
from gridledger.sources.extracts import Extracts
from gridledger.sources.folder import DataFolder
from gridledger.sources.normalized import build_normalized_tables
from gridledger.sources.upkeep import compact, find_unreferenced_folders
from gridledger.sources.warehouse import Warehouse
from gridledger.streaming.landing import Landing

# Options that are handed on, under the same names, to the query or job that has them.
_FORWARDED_OPTIONS = (
    "year",
    "as_of",
    "fuel_code",
    "limit",
    "grain",
    "on_duplicate",
    "lots",
    "by",
)
_WAREHOUSE_TABLES = [name for name in TABLES if name not in INPUT_TABLES]


def _get_forwarded_options(args: Namespace) -> dict:
    given = {name: getattr(args, name, None) for name in _FORWARDED_OPTIONS}
    return {name: value for name, value in given.items() if value is not None}


def _open_inputs(spark: SparkSession, args: Namespace) -> DataFolder:
    return DataFolder(
        spark, args.inputs or args.warehouse, args.atlas, args.line_breaks
    )


def _open_writable_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    """The warehouse to write. A new one's buckets follow the size of its inputs."""
    warehouse = Warehouse(spark, args.warehouse)
    if warehouse.version:
        return warehouse
    buckets = args.buckets or compute_bucket_count(
        files.size(spark, args.inputs or args.warehouse)
    )
    return Warehouse(spark, args.warehouse, buckets)


def _open_existing_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    """The warehouse to read. A mistyped path must not pass for one with empty tables."""
    warehouse = Warehouse(spark, args.warehouse)
    if not warehouse.version:
        raise SystemExit(f"{args.warehouse} holds no warehouse")
    return warehouse


def _output_result(rows: DataFrame, args: Namespace) -> None:
    if args.parquet:
        rows.write.parquet(args.parquet)
    elif args.csv:
        write_csv(rows, args.csv)
    else:
        rows.show(args.show, truncate=False)


def _build(spark: SparkSession, args: Namespace) -> None:
    """Run the whole load, or what is left of it, from saved responses and side files."""
    build.build_warehouse(
        _open_writable_warehouse(spark, args), _open_inputs(spark, args), args.run
    )


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Bring a warehouse up to date from a delivery, all at once, and log every changed row."""
    log = refresh.refresh_warehouse(
        _open_existing_warehouse(spark, args),
        _open_inputs(spark, args),
        args.by,
        args.run,
    )
    log.groupBy("version", "table_name", "action").count().orderBy(
        "table_name", "action"
    ).show()


def _link(spark: SparkSession, args: Namespace) -> None:
    """Write the atlas with the ids that names and states give its lines of unknown plants."""
    inputs = _open_inputs(spark, args)
    plants = _open_existing_warehouse(spark, args)["plants"]
    links = match_atlas_to_plants(inputs["plant_atlas"], plants, inputs["facet_values"])
    write_csv(fill_atlas_plant_ids(inputs["plant_atlas"], links), args.output)


def _repair(spark: SparkSession, args: Namespace) -> None:
    """Run all routine repairs, or what is left of them, and show their results at once."""
    repair_warehouse(
        _open_existing_warehouse(spark, args), _open_inputs(spark, args), args.run
    )


def _import(spark: SparkSession, args: Namespace) -> None:
    """Replace the stored tables by the Parquet exports among the inputs."""
    build.create_warehouse(
        _open_writable_warehouse(spark, args), _open_inputs(spark, args).exports()
    )


def _job(spark: SparkSession, args: Namespace) -> None:
    """Run one load, repair or check."""
    job = JOBS[args.name]
    inputs = _open_inputs(spark, args)
    job.run(
        _open_writable_warehouse(spark, args),
        *(inputs[name] for name in job.inputs),
        **_get_forwarded_options(args),
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Work through the files that have landed since the last run."""
    job = STREAMS[args.name]
    inputs = _open_inputs(spark, args)
    pace = {"files_per_batch": args.files_per_batch, "every": args.every}
    landing = Landing(args.landing, args.checkpoint, json_files=args.json_files, **pace)
    job.run(
        _open_writable_warehouse(spark, args),
        landing,
        *(inputs[name] for name in job.inputs),
    )


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Write the fourteen standard reports as extracts."""
    tables = DataFolder(spark, args.folder)
    extracts = Extracts(spark, args.output)
    publish_reports(tables, extracts, **_get_forwarded_options(args)).show(
        truncate=False
    )


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a report, check, model or trial run by name. The folder is not changed."""
    _output_result(
        QUERIES[args.name](spark, args.folder, **_get_forwarded_options(args)), args
    )


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run Spark SQL over the warehouse's tables."""
    warehouse = _open_existing_warehouse(spark, args)
    tables = {
        name: warehouse[name]
        for name in _WAREHOUSE_TABLES
        if name in args.statement.lower()
    }
    if args.normalized:
        tables |= build_normalized_tables(warehouse)
    for name, rows in tables.items():
        rows.createOrReplaceTempView(name)
    in_braces = {
        name: rows for name, rows in tables.items() if f"{{{name}}}" in args.statement
    }
    _output_result(spark.sql(args.statement, **in_braces), args)


def _export(spark: SparkSession, args: Namespace) -> None:
    """Write the normalized tables as CSV, one new folder each, to load into a database."""
    for name, rows in build_normalized_tables(
        _open_existing_warehouse(spark, args)
    ).items():
        write_csv(rows, f"{args.output}/{name}")


def _normalise(spark: SparkSession, args: Namespace) -> None:
    """Publish the normalized tables as Parquet, holding back the rows that break a foreign key."""
    tables = DataFolder(spark, args.folder)
    output = Extracts(spark, args.output)
    facets = DataFolder(spark, args.inputs or args.folder)["facet_values"]
    normalise_warehouse(tables, facets, output).show(truncate=False)


def _status(spark: SparkSession, args: Namespace) -> None:
    """Print a warehouse's version, finished stages, and how many writes make up each table."""
    warehouse = _open_existing_warehouse(spark, args)
    print(f"version {warehouse.version}")
    for stage in warehouse.finished_stages:
        print(f"finished {stage}")
    for name in filter(warehouse.has_table, _WAREHOUSE_TABLES):
        print(f"{name}: {len(warehouse.writes(name))} write(s)")


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite a table that appends have scattered over small files."""
    compact(_open_existing_warehouse(spark, args), args.table)


def _unused(spark: SparkSession, args: Namespace) -> None:
    """Print the folders that the newest version of a warehouse no longer reads."""
    for folder in find_unreferenced_folders(_open_existing_warehouse(spark, args)):
        print(folder)


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _build_parser() -> ArgumentParser:
    reads, writes, classes, reports, returns = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    reads.add_argument("--warehouse", required=True, help="folder of the warehouse")
    writes.add_argument(
        "--inputs", help="folder of inputs, if they don't lie in the warehouse's"
    )
    writes.add_argument("--buckets", type=int, help="plant buckets of a new warehouse")
    writes.add_argument(
        "--atlas", help="CSV file or folder to use in place of the inputs' atlas"
    )
    writes.add_argument(
        "--line-breaks",
        action=BooleanOptionalAction,
        help="whether atlas values hold any",
    )
    classes.add_argument(
        "--by", choices=["code", "id"], help="how the taxonomy names fuels"
    )
    reports.add_argument("--year", type=int, help="calendar year of the generation")
    reports.add_argument(
        "--as-of", type=date.fromisoformat, help="date of the capacity"
    )
    reports.add_argument("--fuel-code", help="fuel whose plants to list")
    reports.add_argument("--limit", type=int, help="length of a top list")
    returns.add_argument("--parquet", help="new folder to write the result to")
    returns.add_argument("--csv", help="new folder to write the result to")
    returns.add_argument("--show", type=int, default=50, help="rows to print otherwise")

    parser = ArgumentParser(prog="gridledger", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_setting,
        help="Spark setting as KEY=VALUE",
    )
    commands = parser.add_subparsers(dest="command", required=True)
    listing = commands.add_parser(
        "list", help="Name and describe the queries, jobs or streams."
    )
    listing.add_argument(
        "kind", nargs="?", choices=["query", "job", "stream"], default="query"
    )

    def command(action: Callable, *options: ArgumentParser) -> ArgumentParser:
        added = commands.add_parser(
            action.__name__[1:], help=action.__doc__, parents=options
        )
        added.set_defaults(
            action=action, settings=LOAD_SETTINGS if writes in options else {}
        )
        return added

    whole = command(_build, reads, writes)
    whole.add_argument("--run", default="initial", help="name to resume it by")
    update = command(_refresh, reads, writes, classes)
    update.add_argument("--run", default="refresh", help="name to resume it by")
    command(_link, reads, writes).add_argument(
        "--output", required=True, help="new CSV folder"
    )
    repair = command(_repair, reads, writes)
    repair.add_argument("--run", default="repair", help="name to resume it by")
    command(_import, reads, writes)

    job = command(_job, reads, writes, classes)
    job.add_argument("name", choices=JOBS, metavar="name", help="see 'list job'")
    job.add_argument(
        "--on-duplicate", choices=["first", "sum"], help="for a fuel's prime movers"
    )
    job.add_argument("--lots", type=int, help="commits to split a resumable load into")

    stream = command(_stream, reads, writes)
    stream.add_argument(
        "name", choices=STREAMS, metavar="name", help="see 'list stream'"
    )
    stream.add_argument("--landing", required=True, help="folder in which files land")
    stream.add_argument(
        "--checkpoint", required=True, help="folder for this stream's progress"
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="by default, all that have landed"
    )
    stream.add_argument(
        "--every", help="keep watching at this interval, such as '5 minutes'"
    )
    stream.add_argument(
        "--json-files", action="store_true", help="one response per file"
    )

    publish = command(_publish, reports)
    publish.add_argument("folder", help="warehouse or folder of tables")
    publish.add_argument("--output", required=True, help="folder of the extracts")

    query = command(_query, classes, reports, returns)
    query.add_argument("name", choices=QUERIES, metavar="name", help="see 'list'")
    query.add_argument("folder", help="warehouse or folder of tables")
    query.add_argument(
        "--grain", choices=["fuel", "subcategory"], help="what competes to lead"
    )

    sql = command(_sql, reads, returns)
    sql.add_argument("statement")
    sql.add_argument(
        "--normalized", action="store_true", help="tables refer to lookups by id"
    )

    normalise = command(_normalise)
    normalise.add_argument("folder", help="warehouse or folder of tables")
    normalise.add_argument(
        "--inputs", help="folder of the code lists, if they lie elsewhere"
    )
    normalise.add_argument(
        "--output", required=True, help="folder of the normalized tables"
    )

    command(_export, reads).add_argument(
        "--output", required=True, help="folder to write into"
    )
    command(_status, reads)
    command(_compact, reads).add_argument(
        "table", choices=_WAREHOUSE_TABLES, metavar="table"
    )
    command(_unused, reads)
    return parser


def _get_runners_by_name(kind: str) -> dict[str, Callable]:
    if kind == "query":
        return QUERIES
    return {name: job.run for name, job in (JOBS if kind == "job" else STREAMS).items()}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, function in _get_runners_by_name(args.kind).items():
            print(f"{name}: {inspect.getdoc(function).splitlines()[0]}")
        return
    if args.command in ("query", "job"):
        taken = inspect.signature(
            _get_runners_by_name(args.command)[args.name]
        ).parameters
        for option in _get_forwarded_options(args).keys() - taken:
            parser.error(f"{args.name} takes no --{option.replace('_', '-')}")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("gridledger").setLevel(logging.INFO)
    settings = args.settings | dict(args.conf)
    args.action(
        SparkSession.getActiveSession() or start_session(settings=settings), args
    )
