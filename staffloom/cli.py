"""Command-line interface: ``python -m staffloom list`` and ``python -m staffloom run <job> --input <folder>``."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import date
from decimal import Decimal

from staffloom.catalog import Job, all_jobs, jobs_by_subject
from staffloom.operators.layout import TARGET_FILE_BYTES
from staffloom.plans.storage.upkeep import optimize_table
from staffloom.session import build_session
from staffloom.sources.scratch import scratch_scope
from staffloom.sources.warehouse import RUN_ID_SETTING, Snapshot, Warehouse


def parse_option(text: str) -> tuple[str, object]:
    """Parse ``name=value``, reading the value as JSON, a date or a JSON list of dates, falling back to a string."""
    name, separator, raw_value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected name=value, got {text!r}")
    try:
        value = json.loads(raw_value, parse_float=Decimal)
    except ValueError:
        value = raw_value
    return name, (
        [_parse_date_or_keep(item) for item in value]
        if isinstance(value, list)
        else _parse_date_or_keep(value)
    )


def _parse_date_or_keep(value: object) -> object:
    try:
        return date.fromisoformat(value)
    except (TypeError, ValueError):
        return value


def _job_named(name: str) -> Job:
    if name not in all_jobs():
        raise argparse.ArgumentTypeError(f"no job {name!r}; see 'staffloom list'")
    return all_jobs()[name]


def _list(_: argparse.Namespace) -> None:
    for subject, jobs in jobs_by_subject().items():
        print(subject.removeprefix("plans."))
        for name, job in jobs.items():
            print(f"  {name}: {inspect.getdoc(job).splitlines()[0].replace('``', '')}")


def _describe(args: argparse.Namespace) -> None:
    print(inspect.getdoc(args.job).replace("``", ""))
    for option in inspect.signature(args.job).parameters.values():
        if option.kind == option.KEYWORD_ONLY:
            print(f"  {option.name} = {option.default!r}")


def _run(args: argparse.Namespace) -> None:
    job_params = inspect.signature(args.job).parameters
    options = dict(args.set) | ({"output_dir": args.output} if args.output else {})
    for name, value in options.items():
        if name not in job_params:
            raise SystemExit(
                f"{args.job.__name__} takes no {name}; see 'staffloom describe {args.job.__name__}'"
            )
        if isinstance(job_params[name].default, tuple) and not isinstance(value, list):
            options[name] = [value]
    spark = build_session(
        args.master, {RUN_ID_SETTING: args.run_id} if args.run_id else None
    )
    with scratch_scope():
        result_df = args.job(spark, args.input, **options)
        if args.save:
            result_df.write.parquet(args.save)
        else:
            result_df.show(args.rows, truncate=False)


def _tables(args: argparse.Namespace) -> None:
    snapshot = Snapshot.of(build_session(args.master), args.folder)
    print(f"release {snapshot.version}")
    for table in snapshot.table_names:
        print(f"  {table}: {', '.join(snapshot.read(table).columns)}")
    for name, value in snapshot.records.items():
        print(f"record {name}: {json.dumps(value)}")
    for folder in snapshot.superseded_folders():
        print(f"no longer in use: {folder}")


def _tidy(args: argparse.Namespace) -> None:
    warehouse = Warehouse(build_session(args.master), args.folder, args.folder)
    optimize_table(
        warehouse, args.table, args.key, args.action, args.target_bytes
    ).show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="staffloom", description="Reports and jobs on staff and order data."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None], summary: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary)
        subparser.set_defaults(handler=handler)
        return subparser

    add_command("list", _list, "list all reports and jobs")
    add_command(
        "describe", _describe, "explain one of them and its options"
    ).add_argument("job", type=_job_named)

    run = add_command("run", _run, "run one of them")
    run.add_argument(
        "job",
        type=_job_named,
        nargs="?",
        default="department_payroll",
        help="default: %(default)s",
    )
    run.add_argument(
        "--input",
        required=True,
        help="a folder of extracts, or the output of earlier jobs",
    )
    run.add_argument(
        "--output",
        help="where a job publishes its tables; without it the run is a trial",
    )
    run.add_argument(
        "--set",
        type=parse_option,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="an option of the job",
    )
    run.add_argument(
        "--run-id",
        help="a new id lets a job run again on an input that it has already applied",
    )
    run.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result to this new Parquet folder",
    )
    run.add_argument(
        "--rows",
        type=int,
        default=20,
        help="how many rows to print (default: %(default)s)",
    )

    tables = add_command("tables", _tables, "show what an output folder holds")
    tables.add_argument("folder")

    tidy = add_command(
        "tidy", _tidy, "merge or sort the files of a table in an output folder"
    )
    tidy.add_argument("folder")
    tidy.add_argument("table")
    tidy.add_argument("key", help="the column by which the table should be in order")
    tidy.add_argument(
        "--action",
        choices=["REORGANIZE", "REBUILD"],
        help="default: what the disorder calls for",
    )
    tidy.add_argument(
        "--target-bytes",
        type=int,
        default=TARGET_FILE_BYTES,
        help="the size of merged files",
    )

    for spark_command in (run, tables, tidy):
        spark_command.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    args.handler(args)
