"""Command-line interface: one subcommand per job, with the job's parameters as options."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Iterable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from shelfrank import plans, streaming
from shelfrank.session import build_session

Jobs = dict[str, Callable[..., DataFrame]]

_PREVIEW_ROWS = 20

_OPTION_HELP = {
    "data_dir": "the folder with the input tables",
    "serving_dir": "a folder with the serving dataset, if it is not in the data folder",
    "work_dir": "where stages and tables are kept; without it, nothing outlasts the job",
    "output_dir": "where the result files go; by default into the work folder",
    "target_day": "the day to predict; only earlier days are used",
    "first_target_day": "the first of several target days",
    "last_target_day": "the last of several target days",
    "new_day": "the day whose events are folded in",
    "recent_from": "the first day of the recent period",
    "list_length": "the number of candidates per user",
    "candidate_files": "a folder or pattern of CSV files with labelled candidates",
    "model_file": "a saved ranker, or a LightGBM or CatBoost file, to be measured",
    "first_model": "a saved ranker, or a LightGBM or CatBoost file, to use as the main ranker",
    "second_model": "a saved ranker, or a LightGBM or CatBoost file, to use as the second ranker",
    "restart_after": "the stage after which the run stops and resumes",
    "every": "keep running, and look for new files at this interval, such as '1 minute'",
}


def discover_jobs() -> Jobs:
    """Return the recommender's batch and streaming jobs, keyed by name."""
    return collect_jobs(
        importlib.import_module(f"{package.__name__}.{module.name}")
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__)
        if not module.name.endswith("_sql")
    )


def collect_jobs(modules: Iterable[ModuleType]) -> Jobs:
    """Return the functions defined in ``modules`` that take ``spark, data_dir`` first."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
        and function.__module__ == module.__name__
    }


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for the recommender CLI."""
    return build_job_parser("shelfrank", discover_jobs(), _OPTION_HELP)


def build_job_parser(
    prog: str, jobs: Jobs, option_help: dict[str, str]
) -> argparse.ArgumentParser:
    """Build a parser that returns the selected ``job``, ``save`` and the job's own arguments."""
    parser = argparse.ArgumentParser(prog=prog, description="Run a job.")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted(jobs.items()):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            is_required = parameter.default is parameter.empty
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=(
                    parameter.annotation
                    if parameter.annotation in (int, float)
                    else str
                ),
                required=is_required,
                default=None if is_required else parameter.default,
                help=option_help[parameter.name],
            )
        subparser.add_argument(
            "--save", help="write the result to this new folder, as Parquet"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    """Run a job, then save its result or show the first rows."""
    options = vars((parser or build_parser()).parse_args(argv))
    job = options.pop("job")
    save_path = options.pop("save")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("shelfrank").setLevel(logging.INFO)
    result_df = job(build_session(), **options)
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show(_PREVIEW_ROWS)
