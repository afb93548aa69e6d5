"""Load card transactions into a star schema, validate it, and publish revenue and fraud reports."""

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame

from cardlens.plans import (
    ad_hoc,
    archiving,
    end_to_end,
    imports,
    merge,
    publish,
    refresh,
    repair,
    typed_star,
)
from cardlens.plans.batch_load import BATCH_ROWS, BatchLoad
from cardlens.plans.export import CHUNK_ROWS, ChunkedExport
from cardlens.quality.star import BrokenStarError, require_valid_keys, star_row_counts
from cardlens.schema import BATCH_ID, CUSTOMER_TABLE, STAGING_TABLE
from cardlens.session import build_session
from cardlens.sources.database import Database
from cardlens.sources.warehouse import Warehouse
from cardlens.star.model import Star
from cardlens.streaming import deduplication, inputs, loading, monitors, sinks

QUERY_PACKAGES = (
    "plans",
    "star",
    "quality",
    "reports",
    "detection",
    "sketches",
    "models",
    "streaming",
)

# Maps each streaming job name to its (source reader, query starter) pair.
STREAMS = {
    "import": (inputs.watch_deliveries, loading.import_deliveries),
    "star": (inputs.watch_staging, loading.load_star),
    "deduplicate": (inputs.watch_staging, deduplication.deduplicate),
    "hourly-kpis": (inputs.watch_staging, monitors.track_hourly_kpis),
    "alerts": (inputs.watch_staging, monitors.alert_on_anomalies),
    "bursts": (inputs.watch_staging, monitors.track_card_bursts),
    "spikes": (inputs.watch_staging, monitors.track_fraud_spikes),
}

_ARGUMENTS = {
    "warehouse": {"help": "the folder that holds the tables"},
    "archive": {"help": "the folder of the archive star"},
    "cutoff": {
        "type": datetime.fromisoformat,
        "help": "facts before this day or time are moved",
    },
    "source": {"help": "the folder of files to read"},
    "data_dir": {"help": "a warehouse, or a folder of tables called <table>.parquet"},
    "table": {"help": "the table's name, in the warehouse and in the database"},
    "url": {"help": "the database's JDBC address"},
    "name": {"help": "a query that 'list' shows"},
    "statement": {"help": "a Spark SQL statement"},
    "job": {"choices": STREAMS},
    "--namespace": {
        "default": "cards",
        "help": "the warehouse's name in the catalog (default: %(default)s)",
    },
    "--staging": {
        "default": STAGING_TABLE,
        "help": "the staging table to use (default: %(default)s)",
    },
    "--as-of": {
        "type": date.fromisoformat,
        "help": "the day on which ages are taken (default: today)",
    },
    "--batch-rows": {
        "type": int,
        "default": BATCH_ROWS,
        "help": "staging rows per batch (default: %(default)s)",
    },
    "--every": {
        "help": "run a batch this often, such as '1 minute' (default: catch up, then stop)"
    },
    "--files-per-batch": {
        "type": int,
        "help": "the most files in one batch (default: as many as fit 64 GiB)",
    },
    "--keep-versions": {
        "action": "store_true",
        "help": "keep every customer version and merchant location",
    },
    "--strict": {
        "action": "store_true",
        "help": "fill the typed tables, and quarantine rows that do not fit them",
    },
    "--export-name": {
        "default": "export",
        "help": "an export of the same name is resumed (default: %(default)s)",
    },
    "--chunk-rows": {
        "type": int,
        "default": CHUNK_ROWS,
        "help": "rows per transaction (default: %(default)s)",
    },
    "--connections": {
        "type": int,
        "default": Database.connections,
        "help": "chunks at once (default: %(default)s)",
    },
    "--insert-rows": {
        "type": int,
        "default": Database.batch_rows,
        "help": "rows per insert (default: %(default)s)",
    },
    "--user": {"help": "the database user"},
    "--password-file": {"type": Path, "help": "a file that holds the user's password"},
    "--rows": {
        "type": int,
        "default": 50,
        "help": "how many rows to print (default: %(default)s)",
    },
    "--output": {
        "help": "write the whole result to this new Parquet folder instead of printing it"
    },
}


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public query functions by name. Each takes a SparkSession and a data directory."""
    modules = [
        importlib.import_module(f"cardlens.{package}.queries")
        for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def run_everything(options: argparse.Namespace) -> None:
    """Import CSV deliveries, rebuild and audit the star schema, and publish the standard reports."""
    reports = end_to_end.run_reporting_pipeline(
        options.source, _build_warehouse(options), options.as_of
    )
    publish.compute_control_totals(reports).show(len(reports), truncate=False)


def import_files(options: argparse.Namespace) -> None:
    """Append CSV deliveries to the staging table."""
    warehouse = _build_warehouse(options)
    staging = warehouse.table(options.staging)
    quarantine = warehouse.table(imports.REJECTED_LINES_TABLE)
    imports.import_deliveries(options.source, staging, quarantine)


def create_tables(options: argparse.Namespace) -> None:
    """Create the four typed tables of the star schema."""
    typed_star.create_star_schema(_build_warehouse(options))


def refresh_star(options: argparse.Namespace) -> None:
    """Rebuild the star schema from staging."""
    warehouse = _build_warehouse(options)
    load_fn = typed_star.load_declared_star if options.strict else refresh.refresh_star
    grain = (
        refresh.VERSION_GRAIN if options.keep_versions else refresh.NATURAL_KEY_GRAIN
    )
    load_fn(warehouse.table(options.staging).read(), warehouse, grain)


def load_in_batches(options: argparse.Namespace) -> None:
    """Run or resume the initial load of the star schema in batches."""
    warehouse = _build_warehouse(options)
    BatchLoad(warehouse, options.batch_rows).run(
        warehouse.table(options.staging).read()
    )


def merge_staging(options: argparse.Namespace) -> None:
    """Merge staging into the existing star schema, preserving its surrogate keys."""
    warehouse = _build_warehouse(options)
    staging = warehouse.table(options.staging).read()
    merge.upsert_customers(staging, warehouse.table(CUSTOMER_TABLE))
    merge.merge_facts(staging, warehouse).groupBy("action").count().show()


def check_star(options: argparse.Namespace) -> None:
    """Print the row counts of the star schema tables, and fail on key integrity violations."""
    star = Star.stored_in(_build_warehouse(options))
    star_row_counts(star).show(truncate=False)
    require_valid_keys(star)


def repair_star(options: argparse.Namespace) -> None:
    """Deduplicate facts and clear orphaned foreign keys."""
    repair.repair_facts(_build_warehouse(options)).groupBy("reasons").count().show(
        truncate=False
    )


def archive_facts(options: argparse.Namespace) -> None:
    """Archive facts before the cutoff, with the dimension rows they reference, to a separate star schema."""
    live = _build_warehouse(options)
    archiving.archive_facts(
        live,
        Warehouse(live.spark, f"{live.namespace}_archive", options.archive),
        options.cutoff,
    )


def publish_reports(options: argparse.Namespace) -> None:
    """Publish the twenty standard reports as tables."""
    warehouse = _build_warehouse(options)
    reports = publish.publish_reports(
        Star.stored_in(warehouse), warehouse, options.as_of
    )
    publish.compute_control_totals(reports).show(len(reports), truncate=False)


def publish_dashboard(options: argparse.Namespace) -> None:
    """Publish the denormalized extract and the source table for each dashboard visual."""
    warehouse = _build_warehouse(options)
    star = Star.stored_in(warehouse)
    publish.publish_extract(star, warehouse.table("dashboard_extract"), options.as_of)
    visuals = publish.publish_dashboard_pages(star, warehouse, options.as_of)
    visuals.show(len(publish.DASHBOARD_VISUALS), truncate=False)


def export_table(options: argparse.Namespace) -> None:
    """Append a table to the JDBC table of the same name, or resume an interrupted export."""
    auth = {"user": options.user} if options.user else {}
    if options.password_file:
        auth["password"] = options.password_file.read_text().rstrip("\n")
    warehouse = _build_warehouse(options)
    database = Database(options.url, auth, options.connections, options.insert_rows)
    source_df = warehouse.table(options.table).read().drop(BATCH_ID, "source_file")
    plan_table = warehouse.table(f"{options.table}_{options.export_name}_plan")
    rows_per_chunk = ChunkedExport(
        source_df, plan_table, database, options.table, options.chunk_rows
    ).run()
    print(f"Wrote {sum(rows_per_chunk.values())} rows in {len(rows_per_chunk)} chunks")


def run_stream(options: argparse.Namespace) -> None:
    """Run a streaming job on the files arriving in a source directory."""
    warehouse = _build_warehouse(options)
    read_stream, start_query = STREAMS[options.job]
    stream = read_stream(warehouse.spark, options.source, options.files_per_batch)
    start_query(stream, warehouse, every=options.every).awaitTermination()


def compact_tables(options: argparse.Namespace) -> None:
    """Compact the small files of stopped streams, and list the directories that no table references."""
    warehouse = _build_warehouse(options)
    for monitor_table in monitors.get_existing_monitor_tables(warehouse):
        monitor_table.compact()
    for table in warehouse.tables():
        table.register()
        table.finish_swap()
        sinks.compact(table)
        for path in table.superseded_paths():
            print(path)


def run_sql(options: argparse.Namespace) -> None:
    """Run SQL on the warehouse tables, using the same string comparison rules as the reports."""
    warehouse = _build_warehouse(options)
    ad_hoc.register_sql_tables(warehouse)
    _output_result(warehouse.spark.sql(options.statement), options)


def run_query(options: argparse.Namespace) -> None:
    """Run a named query on a warehouse or a directory of tables, without modifying it."""
    query = discover_queries().get(options.name)
    if query is None:
        raise SystemExit(f"There is no query {options.name!r}; 'list' shows them all")
    accepts_as_of = "as_of" in inspect.signature(query).parameters
    query_kwargs = {"as_of": options.as_of or date.today()} if accepts_as_of else {}
    _output_result(query(build_session(), options.data_dir, **query_kwargs), options)


def list_queries(_: argparse.Namespace) -> None:
    """List the available queries with a one-line description of each."""
    for name, function in discover_queries().items():
        print(f"{name:32}{inspect.getdoc(function).splitlines()[0]}")


COMMANDS = {
    "run": (run_everything, "warehouse source --namespace --as-of"),
    "import": (import_files, "warehouse source --namespace --staging"),
    "create": (create_tables, "warehouse --namespace"),
    "refresh": (
        refresh_star,
        "warehouse --namespace --staging --keep-versions --strict",
    ),
    "load": (load_in_batches, "warehouse --namespace --staging --batch-rows"),
    "merge": (merge_staging, "warehouse --namespace --staging"),
    "check": (check_star, "warehouse --namespace"),
    "repair": (repair_star, "warehouse --namespace"),
    "archive": (archive_facts, "warehouse archive cutoff --namespace"),
    "publish": (publish_reports, "warehouse --namespace --as-of"),
    "dashboard": (publish_dashboard, "warehouse --namespace --as-of"),
    "export": (
        export_table,
        "warehouse table url --namespace --user --password-file --export-name --chunk-rows --connections --insert-rows",
    ),
    "stream": (
        run_stream,
        "job warehouse source --namespace --every --files-per-batch",
    ),
    "compact": (compact_tables, "warehouse --namespace"),
    "sql": (run_sql, "warehouse statement --namespace --rows --output"),
    "query": (run_query, "name data_dir --as-of --rows --output"),
    "list": (list_queries, ""),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: ``sys.argv[1:]``) and run the selected subcommand."""
    parser = argparse.ArgumentParser(prog="cardlens", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (action, argument_names) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for argument in argument_names.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    options = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("cardlens").setLevel(logging.INFO)
    try:
        options.action(options)
    except (FileNotFoundError, BrokenStarError) as error:
        raise SystemExit(f"cardlens: {error}") from error


def _build_warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session(), options.namespace, options.warehouse)


def _output_result(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)
