"""Command-line interface: ``python -m riskloom JOB --input FOLDER --output FOLDER``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.parsing import ISO_DATE
from riskloom.jobs import JOBS, MODULES, Job, discover_jobs
from riskloom.models.store import ModelError
from riskloom.operators.reports import preview
from riskloom.plans.rule_scores import load_rules
from riskloom.session import start_session
from riskloom.settings import DEFAULTS, PROFILES, Settings, StreamSettings
from riskloom.sources.files import MissingDataError
from riskloom.sources.inputs import Extract, SchemaError
from riskloom.sources.outputs import CSV_COMPRESSIONS, FORMATS, Destination, Outputs
from riskloom.sources.postings import DeliveryError

# Options that only some jobs accept.
_JOB_OPTIONS = ("model_dir", "days", "extract_names", "extract_date_format")


def _get_doc_summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0]


def _format_job_list() -> str:
    lines = []
    for module in MODULES:
        lines += [
            "",
            _get_doc_summary(module),
            *(
                f"  {job.__name__:32}{_get_doc_summary(job)}"
                for job in discover_jobs(module)
            ),
        ]
    return "\n".join(lines)


def _table_name(text: str) -> tuple[str, str]:
    table, _, name = text.partition("=")
    if not name:
        raise argparse.ArgumentTypeError(f"expected TABLE=NAME, not {text!r}")
    return table, name


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="riskloom",
        description="Run one risk job on Spark.",
        epilog=_format_job_list(),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    add = parser.add_argument
    date_kwargs = {"type": date.fromisoformat, "metavar": "DAY"}
    add("job", choices=JOBS, metavar="JOB", help="one of the jobs listed below")
    add("--input", required=True, metavar="FOLDER", help="where the input tables lie")
    add(
        "--output",
        required=True,
        metavar="FOLDER",
        help="where results, models and stream checkpoints go",
    )
    table_name_kwargs = {"nargs": "+", "type": _table_name, "metavar": "TABLE=NAME"}
    add(
        "--names",
        default=(),
        help="the inputs that lie under other names, such as kyc_clients=parties",
        **table_name_kwargs,
    )
    add(
        "--date-format",
        default=ISO_DATE,
        help="how the inputs write their dates (default: %(default)s)",
    )
    add(
        "--one-record-per-line",
        action="store_true",
        help="no CSV field holds a line break, so files can be split",
    )
    add(
        "--output-format",
        choices=FORMATS,
        help="the format of the stored datasets; the two reports are always CSV",
    )
    add(
        "--csv-compression",
        choices=CSV_COMPRESSIONS,
        help="how CSV datasets are packed; needs --output-format",
    )
    add(
        "--profile",
        choices=PROFILES,
        default=DEFAULTS.profile,
        help="the rules and policy of every stage",
    )
    add(
        "--votes-to-escalate", type=int, default=DEFAULTS.votes_to_escalate, metavar="N"
    )
    add(
        "--as-of",
        default=DEFAULTS.as_of,
        help="the day of the extract (default: %(default)s)",
        **date_kwargs,
    )
    add(
        "--training-cutoff",
        default=DEFAULTS.training_cutoff,
        help="saved models learn from before it",
        **date_kwargs,
    )
    add(
        "--rules",
        metavar="FOLDER",
        help="use the compliance_rules table there instead of the stock rules",
    )
    add(
        "--model-dir",
        metavar="FOLDER",
        help="score with this saved model instead of fitting one",
    )
    add(
        "--days",
        nargs="+",
        help="rebuild only these snapshots of a backfill",
        **date_kwargs,
    )
    add(
        "--extract-names",
        help="the names under which an extract is exported",
        **table_name_kwargs,
    )
    add("--extract-date-format", help="the date format in which an extract is exported")
    add(
        "--interval",
        help="keep a stream running and look for files this often, such as '1 minute'",
    )
    add(
        "--files-per-batch",
        type=int,
        default=DEFAULTS.stream.files_per_batch,
        metavar="N",
    )
    return parser


def _run(spark: SparkSession, job: Job, args: argparse.Namespace) -> DataFrame:
    """Run a job with the arguments it accepts, and write its result unless it writes its own output."""
    settings = Settings(
        as_of=args.as_of,
        training_cutoff=args.training_cutoff,
        rules=load_rules(spark, args.rules) if args.rules else DEFAULTS.rules,
        stream=StreamSettings(args.files_per_batch, args.interval),
        profile=args.profile,
        votes_to_escalate=args.votes_to_escalate,
    )
    extract = Extract(
        args.input, dict(args.names), args.date_format, args.one_record_per_line
    )
    output = args.output
    if args.output_format:
        output = Destination(output, args.output_format, args.csv_compression)
    available_kwargs = vars(args) | {"output_dir": output, "settings": settings}
    job_kwargs = {
        name: available_kwargs[name]
        for name in list(inspect.signature(job).parameters)[2:]
        if available_kwargs[name]
    }
    result = job(spark, extract, **job_kwargs)
    return (
        result
        if "output_dir" in job_kwargs
        else Outputs(spark, output).write(job.__name__, result)
    )


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested job, show a preview of its result and return the exit code."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    job = JOBS[args.job]
    for option in _JOB_OPTIONS:
        if getattr(args, option) and option not in inspect.signature(job).parameters:
            parser.error(f"{args.job} does not take --{option.replace('_', '-')}")
    if args.csv_compression and not args.output_format:
        parser.error("--csv-compression needs --output-format")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    try:
        preview(_run(start_session(), job, args)).show(truncate=60)
    except (MissingDataError, SchemaError, ModelError, DeliveryError) as error:
        print(f"riskloom: {error}", file=sys.stderr)
        return 1
    return 0
