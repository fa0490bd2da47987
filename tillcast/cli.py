"""The command line: `python -m tillcast <job> --input-dir ... [--output-dir ...]`.

Every parameter of a job function is an option of the same name.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from typing import Any

from tillcast.catalog import Job, discover_jobs
from tillcast.functions.text import ID_SEPARATOR
from tillcast.runtime import session_builder


def _series_key(text: str) -> tuple[int, int]:
    store, dept = text.split(ID_SEPARATOR)
    return int(store), int(dept)


def _key_group(text: str) -> list[str]:
    return text.split(",")


_OPTIONS: dict[str, dict[str, Any]] = {
    "input_dir": {"help": "folder that holds the input tables"},
    "output_dir": {
        "help": "folder for reports, logs, models and tables; reuse it to resume"
    },
    "model_name": {"help": "name of a registered model"},
    "alias": {"help": "which of its versions to use"},
    "reports_dir": {
        "help": "folder that holds the newly reported figures, if not the input folder"
    },
    "model": {
        "metavar": "MODULE:FUNCTION",
        "help": "a frozen model, or with --weights-path what loads one",
    },
    "weights_path": {"help": "where the frozen model's weights are"},
    "regressor": {
        "metavar": "MODULE:CLASS",
        "help": "an MLlib regressor, such as pyspark.ml.regression:FMRegressor",
    },
    "chain": {
        "help": "path of a saved pyspark.ml Pipeline with a forecaster among its stages"
    },
    "grid": {
        "type": json.loads,
        "metavar": "JSON",
        "help": 'values to try, such as {"fit_weight": [5, 1]}',
    },
    "scenarios": {
        "type": json.loads,
        "metavar": "JSON",
        "help": "paths of covariate tables by scenario name",
    },
    "table": {"help": "name of a Parquet table in the input folder"},
    "tables": {"nargs": "+", "help": "names of Parquet tables in the input folder"},
    "keys": {"nargs": "+", "help": "key columns"},
    "values": {"nargs": "+", "help": "value columns"},
    "time": {"help": "date column"},
    "target": {"help": "column to forecast"},
    "holiday": {"help": "column that marks holidays"},
    "step": {
        "help": "time between two rows of a series, such as 'day', '2 weeks', 'month' or 'month_end'"
    },
    "season": {"type": int, "help": "length of the season in steps"},
    "fallbacks": {
        "type": _key_group,
        "nargs": "+",
        "metavar": "KEY[,KEY]",
        "help": "fallback levels, nearest first",
    },
    "fold_length": {"type": int, "help": "number of dates in a fold"},
    "horizon": {"type": int, "help": "number of steps to forecast"},
    "period": {"type": int, "help": "length of the season in rows"},
    "lags": {"type": int, "nargs": "+", "help": "lags of the sales to use as features"},
    "windows": {"type": int, "nargs": "+", "help": "lengths of the rolling windows"},
    "settings": {
        "type": json.loads,
        "metavar": "JSON",
        "help": 'such as [{"name": "a", "params": {"maxDepth": 4}}]',
    },
    "count": {"type": int, "help": "how many to list"},
    "folds": {"type": int, "help": "number of folds"},
    "weeks": {"type": int, "help": "number of validation weeks"},
    "files_per_batch": {"type": int, "help": "most input files in one micro-batch"},
    "stores": {"type": int, "nargs": "+", "help": "use only these stores"},
    "depts": {"type": int, "nargs": "+", "help": "use only these departments"},
    "budgets": {
        "type": int,
        "nargs": "+",
        "help": "numbers of training steps to compare",
    },
    "series": {
        "type": _series_key,
        "nargs": "+",
        "metavar": "STORE_DEPT",
        "help": "use these series",
    },
    "params": {
        "type": json.loads,
        "metavar": "JSON",
        "help": 'model parameters, such as {"maxIter": 200}',
    },
    "strict": {
        "action": "store_true",
        "help": "fail on any malformed line or repeated key",
    },
    "register_as_best": {
        "action": argparse.BooleanOptionalAction,
        "help": "also register for production",
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="tillcast", description="Weekly retail sales forecasting on Apache Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        _add_options(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, then write its result to Parquet or show its first rows."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    result_dir = options.pop("result_dir")
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillcast").setLevel(logging.INFO)

    result_df = job(
        session_builder().appName(f"tillcast {job.__name__}").getOrCreate(), **options
    )
    if result_dir:
        result_df.write.parquet(result_dir)
    else:
        result_df.show()


def _add_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    subparser.set_defaults(job=job)
    for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
        flag = "--" + name.replace("_", "-")
        required = parameter.default is inspect.Parameter.empty
        subparser.add_argument(
            flag, required=required, default=parameter.default, **_OPTIONS[name]
        )
    subparser.add_argument(
        "--result-dir", help="save the returned rows as Parquet in this new folder"
    )
