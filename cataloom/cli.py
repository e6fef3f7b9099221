"""Command-line interface that exposes each job as a subcommand and its parameters as arguments."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
import pkgutil
from collections.abc import Callable, Sequence
from datetime import datetime
from fractions import Fraction

from cataloom import jobs
from cataloom.session import build_session
from cataloom.sources.database import Database, resolve_database
from cataloom.streaming.runner import TriggerConfig


def _database_from_env(variable: str) -> Database:
    # The connection string may contain a password, which must not appear in shell history or the process list.
    if not os.environ.get(variable):
        raise argparse.ArgumentTypeError(
            f"the environment variable {variable} is not set"
        )
    return resolve_database(os.environ[variable])


# argparse settings for each job parameter. A parameter name has the same meaning in every job.
_PARAMETERS = {
    "data_dir": {"help": "folder of the input tables"},
    "root": {"help": "folder to search, at any depth"},
    "catalog_dir": {"help": "folder of the catalog"},
    "output_dir": {"help": "folder for the tables that the job writes"},
    "state_dir": {
        "help": "folder in which the stream keeps its table and its progress"
    },
    "pattern": {
        "help": "shell pattern for the files, which may name folders too; case matters"
    },
    "patterns": {"help": "shell patterns to try out", "nargs": "+"},
    "spellings": {
        "help": "added cell names, each written table.column=CellName",
        "nargs": "+",
    },
    "prefix": {"help": "what the names of the three tables begin with"},
    "extractor": {
        "help": "function that reads one file, as module:name",
        "type": pkgutil.resolve_name,
    },
    "on_disk": {
        "help": "let the parser keep very large models out of memory",
        "action": "store_true",
    },
    "skip_unchanged": {
        "help": "leave out files whose bytes are already loaded",
        "action": "store_true",
    },
    "database": {
        "help": "name of an environment variable that holds an ODBC connection string or sqlite:<path>",
        "type": _database_from_env,
        "nargs": "?",
    },
    "before": {
        "help": "purge files that were last scanned before this time",
        "type": datetime.fromisoformat,
    },
    "terms": {"help": "texts to search for", "nargs": "+"},
    "tables": {"help": "names of the tables", "nargs": "+"},
    "relationships": {
        "help": "links, each written table.column=table.column",
        "nargs": "+",
    },
    "top": {"help": "columns to name per model", "type": int},
    "clusters": {"help": "number of subject areas", "type": int},
    "share": {"help": "least share of the models, from 0 to 1", "type": float},
    "min_files": {"help": "least number of models", "type": int},
    "threshold": {
        "help": "least share of columns that two models have in common",
        "type": Fraction,
    },
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cataloom", description="Harvest report models and analyse the catalog."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name in jobs.__all__:
        job = getattr(jobs, name)
        description = inspect.getdoc(job)
        _add_options(
            subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            job,
        )
    return parser


def _add_options(subparser: argparse.ArgumentParser, job: Callable) -> None:
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        if parameter.name == "pace":
            subparser.add_argument(
                "--interval",
                help='keep running and look for files this often, as in "1 minute"',
            )
            subparser.add_argument(
                "--files-per-batch", type=int, help="most input files to take at once"
            )
        elif parameter.default is parameter.empty or parameter.name == "database":
            subparser.add_argument(parameter.name, **_PARAMETERS[parameter.name])
        else:
            flag = "--" + parameter.name.replace("_", "-")
            subparser.add_argument(
                flag, default=parameter.default, **_PARAMETERS[parameter.name]
            )
    subparser.add_argument(
        "--save",
        metavar="PATH",
        help="write the result there as Parquet instead of showing its top",
    )
    subparser.add_argument(
        "--master",
        help="Spark master, such as local[8]; by default that of spark-submit",
    )
    subparser.set_defaults(job=job)


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job, save_path, master = (options.pop(name) for name in ("job", "save", "master"))
    if "interval" in options:
        options["pace"] = TriggerConfig(
            options.pop("interval"), options.pop("files_per_batch")
        )

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("cataloom").setLevel(logging.INFO)
    result_df = job(build_session(master), **options)
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show(truncate=60)
