"""Command-line interface: run a job on a directory of tables, or ingest external files."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Sequence

from tunelode import plans
from tunelode.plans.archive import inventory_folder
from tunelode.plans.base import JOBS, Job
from tunelode.plans.cleaning import clean_genre_files
from tunelode.plans.deliveries import import_plays, import_tracks
from tunelode.session import build_session
from tunelode.sources.filesystem import require_paths_absent

PREVIEW_ROWS = 20

# Commands that read raw files. Options are listed in the order of the function's parameters.
FILE_COMMANDS = {
    "inventory": (inventory_folder, ["folder"]),
    "import-plays": (import_plays, ["plays", "mismatches"]),
    "import-tracks": (
        import_tracks,
        ["features", "attributes", "genres", "mismatches"],
    ),
    "clean-genres": (clean_genre_files, ["genres", "mismatches"]),
}
INPUT_HELP = {
    "data": "folder that holds <table>.parquet",
    "folder": "the folder to inspect; it is left untouched",
    "plays": "folder of tab-separated lines with a user, a song and a count",
    "features": "folder of comma-separated measurements",
    "attributes": "file with the name and type of each feature column",
    "genres": "folder of tab-separated lines with a track and a genre",
    "mismatches": "file or folder with the fixed-width list of wrongly matched songs",
}


def all_jobs() -> dict[str, Job]:
    """Import all plan modules and return the registered jobs by name."""
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        importlib.import_module(module.name)
    return dict(JOBS)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given by ``argv``, which defaults to the process arguments."""
    jobs = all_jobs()
    parser = _parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        print(
            "".join(
                f"{name:32}{_docstring_summary(jobs[name])}\n" for name in sorted(jobs)
            ),
            end="",
        )
    elif args.command in FILE_COMMANDS:
        _run(*FILE_COMMANDS[args.command], args)
    elif args.job not in jobs:
        parser.error(f"there is no job {args.job!r}; `list` shows them all")
    elif (
        args.output and "output_dir" not in inspect.signature(jobs[args.job]).parameters
    ):
        parser.error(f"{args.job} leaves no files; use --save to keep its result")
    else:
        _run(jobs[args.job], ["data"], args)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tunelode", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="show every job and what it does")

    def add_command(
        name: str, help_text: str, inputs: list[str]
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(name, help=help_text)
        for option in inputs:
            command.add_argument(f"--{option}", required=True, help=INPUT_HELP[option])
        command.add_argument(
            "--output", help="folder for exports, models, state and the report"
        )
        command.add_argument(
            "--save", help="new folder for the result, instead of a preview"
        )
        command.add_argument(
            "--master", help="Spark master, if not left to spark-submit"
        )
        return command

    add_command("run", "run one job", ["data"]).add_argument("job")
    for name, (job, inputs) in FILE_COMMANDS.items():
        add_command(name, _docstring_summary(job), inputs)
    return parser


def _docstring_summary(job: Job) -> str:
    return inspect.getdoc(job).splitlines()[0]


def _run(job: Job, inputs: list[str], args: argparse.Namespace) -> None:
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session(args.master)
    if args.save:
        require_paths_absent(spark, args.save)
    output_kwargs = {"output_dir": args.output} if args.output else {}
    result = job(spark, *(getattr(args, name) for name in inputs), **output_kwargs)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(PREVIEW_ROWS, truncate=40)
