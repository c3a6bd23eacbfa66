"""Command-line interface: ``python -m termsight JOB SOURCE --output DIR``."""

import argparse
import inspect
import json
import pkgutil
from collections.abc import Sequence
from importlib import import_module

from termsight import plans
from termsight.plans.registry import JOBS, Job
from termsight.session import build_session
from termsight.sources.store import TableStore


def get_registered_jobs() -> dict[str, Job]:
    """Return all jobs by name. Each job registers itself when its module is imported."""
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        import_module(module.name)
    return JOBS


def _value(text: str) -> object:
    """Parse an option value as JSON, such as ``2.0`` or ``["W", "NC"]``, falling back to the raw string."""
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        return text


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "termsight", description="Early-warning learning analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in get_registered_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _, *params = inspect.signature(job).parameters.values()
        subparser.add_argument(
            "--output",
            dest="output_dir",
            required=True,
            help="the folder for the job's tables",
        )
        for param in params:
            if param.default is param.empty:
                subparser.add_argument(param.name)
            elif param.name != "output_dir":
                flag = f"--{param.name.replace('_', '-')}"
                default = param.default
                subparser.add_argument(
                    flag,
                    type=_value,
                    default=default,
                    help=f"default: {json.dumps(default)}",
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, publish its result under the job's name in the output directory, and show the first rows."""
    args = vars(_build_parser().parse_args(argv))
    name = args.pop("job")
    job = get_registered_jobs()[name]
    spark = build_session(f"termsight {name}")
    store = TableStore(spark, args["output_dir"])
    if "output_dir" not in inspect.signature(job).parameters:
        del args["output_dir"]

    previous_version = store.current(name)
    result = job(spark, **args)
    # Streaming jobs already write incrementally, so skip publishing to avoid a full table rewrite.
    is_stream = "every" in args
    if not is_stream and store.current(name) == previous_version:
        result = store.publish(name, result)
    result.show()
    print(
        f"{name} is in {store.root}"
        if is_stream
        else f"{name} is in {store.root}/{name}"
    )
