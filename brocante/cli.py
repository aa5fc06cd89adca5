"""Marketplace interaction analytics: live windows, an interaction graph, KPIs and reports."""

from __future__ import annotations

import argparse
import inspect
import itertools
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import SparkSession

from brocante import application, dashboard
from brocante.operators.serving import MAX_EDGES
from brocante.plans.registry import JOB_FAMILIES, get_all_jobs, get_family_jobs
from brocante.session import build_session
from brocante.sources.feed import FILES_PER_BATCH
from brocante.streaming import events, intents, products, sketches, users, windows

DEFAULT_FOLDERS = {
    "input": application.INPUT_DIR,
    "output": application.OUTPUT_DIR,
    "checkpoint": application.CHECKPOINT_DIR,
}
EXTRA_JOBS = {
    job.name: job
    for job in (
        events.clean_event_job(),
        events.dedup_job(),
        windows.closed_window_job(),
        products.trending_job(),
        products.product_state_job(),
        users.session_job(),
        users.burst_job(),
        intents.match_job(),
        intents.abandonment_job(),
        sketches.uniques_job(),
        sketches.hot_key_job(),
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    options.command(options)


def _run_pipeline(options: argparse.Namespace) -> None:
    """Watch a JSON-lines folder and keep the window, vertex, edge and KPI tables up to date."""
    application.run(
        _create_session(options),
        options.input_dir,
        options.output_dir,
        options.checkpoint_dir,
        files_per_batch=options.files_per_batch,
        interval=None if options.once else options.interval,
        lateness=options.lateness,
        per_batch=options.per_batch,
        write_aliases=options.aliases,
        extra_jobs=[job for name, job in EXTRA_JOBS.items() if name in options.also],
    )


def _show_status(options: argparse.Namespace) -> None:
    """Show the KPIs, the graph's size and the newest window of an output folder."""
    application.status(_create_session(options), options.output_dir).show(
        truncate=False, vertical=True
    )


def _rebuild_tables(options: argparse.Namespace) -> None:
    """Replace the four output tables with those of the whole JSON-lines folder."""
    application.rebuild(_create_session(options), options.input_dir, options.output_dir)


def _print_dashboard(options: argparse.Namespace) -> None:
    """Print the dashboard's panels as one JSON object."""
    pages = dashboard.poll_dashboard(
        _create_session(options),
        options.output_dir,
        options.every or 0,
        options.max_edges,
    )
    for page in itertools.islice(pages, 1 if options.every is None else options.times):
        print(
            (
                page.with_layout(options.layout_steps) if options.layout_steps else page
            ).to_json(),
            flush=True,
        )


def _list_jobs(options: argparse.Namespace) -> None:
    """List the ready-made jobs."""
    for family in JOB_FAMILIES:
        print(f"{family}:")
        for name, job in get_family_jobs(family).items():
            print(f"  {name:30}{_get_doc_summary(job)}")


def _run_job(options: argparse.Namespace) -> None:
    """Run a ready-made job over a folder of Parquet tables."""
    job = get_all_jobs()[options.name]
    if options.work_dir:
        if "work_dir" not in inspect.signature(job).parameters:
            raise SystemExit(f"{options.name} keeps no tables and takes no --work-dir")
        job = partial(job, work_dir=options.work_dir)
    result_df = job(_create_session(options), options.data_dir)
    if options.save_to:
        result_df.write.parquet(options.save_to)
    else:
        result_df.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="brocante", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names one"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_setting,
        metavar="NAME=VALUE",
        help="a Spark setting, such as spark.sql.shuffle.partitions=64; may be repeated",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Callable, *folders: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=_get_doc_summary(command), description=_get_doc_summary(command)
        )
        subparser.set_defaults(command=command)
        for folder in folders:
            default = DEFAULT_FOLDERS.get(folder)
            subparser.add_argument(
                f"--{folder}-dir", default=default, required=default is None
            )
        return subparser

    run_parser = add_command("run", _run_pipeline, "input", "output", "checkpoint")
    run_parser.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)
    run_parser.add_argument(
        "--interval", default=application.INTERVAL, help="time between batches"
    )
    run_parser.add_argument(
        "--once", action="store_true", help="stop when the present files are done"
    )
    run_parser.add_argument(
        "--lateness",
        type=int,
        default=windows.WATERMARK_DELAY,
        help="the watermark delay of the windows table, in seconds",
    )
    run_parser.add_argument(
        "--per-batch",
        action="store_true",
        help="show the graph and KPIs of the last batch alone",
    )
    run_parser.add_argument(
        "--also", nargs="+", default=[], choices=EXTRA_JOBS, help="more live tables"
    )
    run_parser.add_argument(
        "--aliases",
        action=argparse.BooleanOptionalAction,
        default=True,
        help="also write the graph and KPI tables under their second names",
    )
    add_command("status", _show_status, "output")
    add_command("rebuild", _rebuild_tables, "input", "output")
    dashboard_parser = add_command("dashboard", _print_dashboard, "output")
    dashboard_parser.add_argument("--max-edges", type=int, default=MAX_EDGES)
    dashboard_parser.add_argument(
        "--layout-steps", type=int, help="also place the nodes; 20 steps will do"
    )
    dashboard_parser.add_argument(
        "--every",
        type=float,
        nargs="?",
        const=dashboard.REFRESH_SECONDS,
        metavar="SECONDS",
        help="print a new line again and again, by default every 5 seconds",
    )
    dashboard_parser.add_argument(
        "--times", type=int, help="with --every, stop after so many lines"
    )
    add_command("jobs", _list_jobs)
    job_parser = add_command("job", _run_job, "data")
    job_parser.add_argument(
        "name", choices=get_all_jobs(), metavar="NAME", help="a name that `jobs` lists"
    )
    job_parser.add_argument(
        "--work-dir", help="where the job keeps its tables from one run to the next"
    )
    job_parser.add_argument(
        "--save-to", help="a new Parquet folder; without it, the first rows are shown"
    )
    return parser


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _create_session(options: argparse.Namespace) -> SparkSession:
    return build_session(options.master, dict(options.conf))


def _get_doc_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0]
