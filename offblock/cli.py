"""Command-line interface. Each command runs one job and displays its result."""

import argparse
import inspect
import logging
import posixpath
from argparse import Namespace
from collections.abc import Sequence
from dataclasses import replace
from decimal import Decimal

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from offblock.functions.metrics import CONFUSION_CELLS, ErrorCosts
from offblock.jobs import (
    appraisal,
    ingest,
    modelling,
    preparation,
    refinement,
    report,
    serving,
)
from offblock.jobs.pinned_split import PinnedSplit
from offblock.jobs.study import Study
from offblock.ml.classifiers import (
    DEFAULT_MAX_DEPTH,
    DEFAULT_MAX_BINS,
    Classifier,
    RandomForest,
)
from offblock.ml.decisions import Decision
from offblock.ml.grids import parse_grid
from offblock.ml.halving import SearchStopped
from offblock.ml.training import Trainer
from offblock.operators.checks import InputValidationError
from offblock.plans.calendars import CALENDARS
from offblock.plans.features import FEATURE_SETS, build_flight_trainer
from offblock.plans.feeds import upsert_reports
from offblock.plans.models import (
    CLASSIFIERS,
    FOREST_GRID,
    FULL_DEPTH_MODELS,
    fit_cost_tuned_model,
    with_tree_limits,
)
from offblock.plans.rules import FORECAST_COSTS
from offblock.plans.splits import TrainTestSplit, build_modelling_split
from offblock.queries import catalog
from offblock.session import session_builder
from offblock.sources.lookup_files import read_airport_types
from offblock.sources.model_store import (
    ModelRegistry,
    resolve_and_load_model,
    save_model,
)
from offblock.sources.tables import require_table_path, load_table, save_table
from offblock.sources.workspace import list_dir, path_exists
from offblock.streaming import forecasts, reports
from offblock.streaming.job import FILES_PER_BATCH, StreamJob

_OPTIONS = {
    "data": {
        "required": True,
        "help": "folder of input tables, each named <table>.parquet",
    },
    "csv": {"required": True, "help": "folder of raw flight CSV files"},
    "airports": {
        "required": True,
        "help": "airport directory, as Parquet or as a .csv file",
    },
    "flights": {"required": True, "help": "a Parquet table of flights"},
    "output": {"required": True, "help": "folder under which results are written"},
    "registry": {
        "required": True,
        "help": "folder of saved models that records the one in use",
    },
    "model": {
        "required": True,
        "help": "a saved model, or a registry for its model in use",
    },
    "models": {"required": True, "nargs": "+", "help": "saved models or registries"},
    "like": {
        "nargs": "+",
        "default": [],
        "help": "saved models whose settings also compete",
    },
    "split": {
        "metavar": "FOLDER",
        "help": "read the split that split or pin wrote here",
    },
    "classifier": {"choices": list(CLASSIFIERS), "default": modelling.DEFAULT_NAME},
    "features": {"choices": list(FEATURE_SETS), "default": "full"},
    "calendar": {"choices": list(CALENDARS), "default": "legacy"},
    "max-depth": {
        "type": int,
        "help": f"depth of untuned trees, {DEFAULT_MAX_DEPTH} by default",
    },
    "max-bins": {
        "type": int,
        "default": DEFAULT_MAX_BINS,
        "help": "ranges per feature in a tree",
    },
    "max-trials": {
        "type": int,
        "help": "stop after so many new trials; run again to resume",
    },
    "grid": {
        "required": True,
        "nargs": "+",
        "help": "e.g. svm:penalty=0.1,1 dtc:max_depth=4,8",
    },
    "rank-by": {
        "choices": ["f1", "cost"],
        "default": "cost",
        "help": "what makes a setting best",
    },
    "pinned": {
        "required": True,
        "metavar": "FOLDER",
        "help": "the folder that pin wrote",
    },
    "since": {
        "type": int,
        "help": "number of the update to compare with; else the last but one",
    },
    "admit": {"action": "store_true", "help": "also deal new flights into the split"},
    "tolerance": {
        "type": float,
        "default": 0.0,
        "metavar": "SHARE",
        "help": "keep a column numeric if at most this share is text, and set those lines aside",
    },
    "prices": {
        "type": float,
        "nargs": len(CONFUSION_CELLS),
        "metavar": tuple(cell.upper() for cell in CONFUSION_CELLS),
        "help": "cost of a foreseen delay, a missed one, a false alarm and a quiet flight",
    },
    "every": {
        "metavar": "INTERVAL",
        "help": "keep running, with a batch every e.g. '1 minute'",
    },
    "files-per-batch": {
        "type": int,
        "default": FILES_PER_BATCH,
        "help": "size of a micro-batch",
    },
    "save-to": {
        "metavar": "FOLDER",
        "help": "also write the result as a table in this folder",
    },
}
_FIT_OPTIONS = ["calendar", "max-depth", "max-bins"]
_TRAINING_OPTIONS = ["data", "split", "features", *_FIT_OPTIONS]
_TRAINING_OPTIONS_WITHOUT_DEPTH = [
    option for option in _TRAINING_OPTIONS if option != "max-depth"
]
_STREAMING_OPTIONS = ["data", "output", "every", "files-per-batch"]

_STREAMING_JOBS = {
    "flights": reports.CurrentFlights,
    "delay-rates": reports.DailyDelayRates,
    "mean-delays": reports.CurrentMeanDelays,
    "outcomes": forecasts.ForecastOutcomes,
    "monitor": forecasts.ModelMonitor,
}


def _build_trainer(spark: SparkSession, args: Namespace) -> Trainer:
    airport_types = load_table(spark, args.data, "airport_types")
    return build_flight_trainer(
        airport_types, FEATURE_SETS[args.features], args.calendar
    )


def _read_split(spark: SparkSession, args: Namespace) -> TrainTestSplit:
    if not args.split:
        return build_modelling_split(load_table(spark, args.data, "flights"))
    if (pinned_split := PinnedSplit(spark, args.split)).is_pinned():
        return pinned_split.for_modelling()
    return preparation.read_split(spark, args.split)


def _build_classifiers(args: Namespace) -> dict[str, Classifier]:
    return with_tree_limits(args.max_depth, args.max_bins)


def _build_forest(args: Namespace) -> RandomForest:
    return _build_classifiers(args)[modelling.DEFAULT_NAME]


def _build_forest_grid(args: Namespace) -> list[RandomForest]:
    return [replace(forest, max_bins=args.max_bins) for forest in FOREST_GRID]


def _parse_error_costs(args: Namespace) -> ErrorCosts:
    if args.prices is None:
        return FORECAST_COSTS
    return ErrorCosts(*(Decimal(str(cost)) for cost in args.prices))


def _path_basename(path: str) -> str:
    return posixpath.basename(path.rstrip("/"))


def _load_models(spark: SparkSession, paths: Sequence[str]) -> dict[str, PipelineModel]:
    """Load saved models, keyed by path basename, or by full path if any basenames collide."""
    names = [_path_basename(path) for path in paths]
    names = names if len(set(names)) == len(names) else paths
    return {
        name: resolve_and_load_model(spark, path)
        for name, path in zip(names, paths, strict=True)
    }


def _resolve_csv_folder(spark: SparkSession, args: Namespace) -> str:
    # Fail on missing input so that the flight table is not overwritten with an empty one.
    if not list_dir(spark, args.csv):
        raise InputValidationError(f"There are no files in {args.csv}")
    return args.csv


def _run_streaming_job(job: StreamJob, args: Namespace) -> DataFrame:
    job.start(args.data, args.every, args.files_per_batch).awaitTermination()
    return job.result()


def _cmd_query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run one of the predefined queries."""
    result = catalog()[args.name](spark, args.data)
    return save_table(result, args.save_to, args.name) if args.save_to else result


def _cmd_study(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the study end to end, from raw CSV files to model selection."""
    study = Study(
        spark,
        args.output,
        _build_classifiers(args),
        _build_forest_grid(args),
        args.calendar,
        _parse_error_costs(args),
    )
    return study.run(
        _resolve_csv_folder(spark, args), read_airport_types(spark, args.airports)
    )


def _cmd_ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load raw CSV files into a flight table and quarantine invalid records."""
    return ingest.ingest_files(spark, _resolve_csv_folder(spark, args), args.output)


def _cmd_load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load CSV files with arbitrary columns, inferring the schema from all rows."""
    csv_folder = _resolve_csv_folder(spark, args)
    return ingest.load_undeclared_files(spark, csv_folder, args.output, args.tolerance)


def _cmd_explore(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the exploration report."""
    return report.write_exploration_report(
        load_table(spark, args.data, "flights"), args.output
    )


def _cmd_split(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the train/test split for use with the --split option of other commands."""
    return preparation.write_split(load_table(spark, args.data, "flights"), args.output)


def _cmd_pin(spark: SparkSession, args: Namespace) -> DataFrame:
    """Persist the split's ids on the first run, and update its flights with the latest reports."""
    pinned_split = PinnedSplit(spark, args.output)
    flights = load_table(spark, args.data, "flights")
    if not pinned_split.is_pinned():
        pinned_split.pin(flights)
    if path_exists(spark, f"{args.data}/flight_reports.parquet"):
        flights = upsert_reports(
            flights, load_table(spark, args.data, "flight_reports")
        )
    pinned_split.update(flights)
    if args.admit:
        pinned_split.admit()
    return pinned_split.changes()


def _cmd_corrections(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the values of a pinned split's flights that have changed since an earlier update."""
    corrections = PinnedSplit(spark, args.pinned).corrections(args.since)
    return save_table(corrections, args.output, "corrections")


def _cmd_train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train and save a classifier with its lowest-cost threshold; evaluate it on the test set."""
    (train, test), name, costs = (
        _read_split(spark, args),
        args.classifier,
        _parse_error_costs(args),
    )
    model = fit_cost_tuned_model(
        _build_trainer(spark, args), train, _build_classifiers(args)[name], costs
    )
    save_model(spark, model, args.output, name)
    return appraisal.evaluate_models({name: model}, {"test": test}, args.output, costs)


def _cmd_compare(spark: SparkSession, args: Namespace) -> DataFrame:
    """Cross-validate, test and save the four classifiers, and report their error costs."""
    return modelling.compare_classifiers(
        _build_trainer(spark, args),
        _read_split(spark, args),
        args.output,
        _build_classifiers(args),
        _parse_error_costs(args),
    )


def _cmd_choose(spark: SparkSession, args: Namespace) -> DataFrame:
    """Save the lowest-cost classifier and threshold for each scenario in the error_costs table."""
    extra_classifiers = {
        f"like_{index}": Decision.of(resolve_and_load_model(spark, path)).classifier
        for index, path in enumerate(args.like, 1)
    }
    return appraisal.choose_by_prices(
        _build_trainer(spark, args),
        _read_split(spark, args),
        load_table(spark, args.data, "error_costs"),
        args.output,
        _build_classifiers(args) | extra_classifiers,
    )


def _cmd_calibrate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Calibrate the four classifiers to output probabilities, and save them."""
    trainer = _build_trainer(spark, args)
    split = _read_split(spark, args)
    return refinement.calibrate_classifiers(
        trainer, split, args.output, _build_classifiers(args)
    )


def _cmd_grow(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train and save a full-depth decision tree and random forest, and score all flights."""
    deep_models = {
        name: replace(model, max_bins=args.max_bins)
        for name, model in FULL_DEPTH_MODELS.items()
    }
    trainer = _build_trainer(spark, args)
    split = _read_split(spark, args)
    return refinement.grow_to_full_depth(
        trainer, split, args.output, deep_models, _parse_error_costs(args)
    )


def _cmd_turnaround(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train and save a forest with inbound delay and congestion features, and measure the gain."""
    flights, airports = (
        load_table(spark, args.data, t) for t in ("flights", "airport_types")
    )
    return refinement.forecast_turnarounds(
        flights,
        airports,
        args.output,
        _build_forest(args),
        args.calendar,
        _parse_error_costs(args),
    )


def _cmd_search(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a resumable hyperparameter search for the random forest and save the best model."""
    trainer = _build_trainer(spark, args)
    train = _read_split(spark, args).train
    _, history = modelling.tune_forest(
        trainer, train, args.output, _build_forest_grid(args), args.max_trials
    )
    return history


def _cmd_sweep(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a resumable search over custom grids for any classifiers and save the best model."""
    grid = [
        candidate
        for spec in args.grid
        for candidate in parse_grid(spec, _build_classifiers(args))
    ]
    costs = _parse_error_costs(args) if args.rank_by == "cost" else None
    trainer = _build_trainer(spark, args)
    train = _read_split(spark, args).train
    return modelling.search_classifiers(
        trainer, train, args.output, grid, costs, args.max_trials
    )


def _cmd_tune(spark: SparkSession, args: Namespace) -> DataFrame:
    """Tune the random forest and promote the tuned or default model, whichever has lower cost."""
    trainer = _build_trainer(spark, args)
    split = _read_split(spark, args)
    return modelling.tune_and_choose(
        trainer,
        split,
        args.registry,
        _build_forest(args),
        _build_forest_grid(args),
        _parse_error_costs(args),
    )


def _cmd_retrain(spark: SparkSession, args: Namespace) -> DataFrame:
    """Retrain the active model on reported flights, and promote the result if its cost is lower."""
    return serving.retrain(
        _build_trainer(spark, args),
        load_table(spark, args.data, "flights"),
        load_table(spark, args.data, "flight_reports"),
        ModelRegistry(spark, args.registry),
        _build_forest(args),
        _parse_error_costs(args),
    )


def _cmd_evaluate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Evaluate saved models on a flight table with known outcomes, without refitting."""
    datasets = {
        _path_basename(args.flights): spark.read.parquet(
            require_table_path(spark, args.flights)
        )
    }
    models = _load_models(spark, args.models)
    return appraisal.evaluate_models(
        models, datasets, args.output, _parse_error_costs(args)
    )


def _cmd_predict(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score a flight table with a saved model, using the model's saved threshold."""
    flights = spark.read.parquet(require_table_path(spark, args.flights))
    return serving.score_flight_table(
        resolve_and_load_model(spark, args.model), flights, args.output
    )


def _cmd_score(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score the reported flights with the active model."""
    model = ModelRegistry(spark, args.registry).load()
    return serving.score_reports(
        model, load_table(spark, args.data, "flight_reports"), args.output
    )


def _cmd_answer(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score the stream of forecast requests with the active pre-departure model."""
    model = ModelRegistry(spark, args.registry).load()
    return _run_streaming_job(forecasts.RequestScorer(spark, args.output, model), args)


def _cmd_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Incrementally update a table from the report and forecast streams."""
    return _run_streaming_job(_STREAMING_JOBS[args.job](spark, args.output), args)


_COMMANDS = {
    "query": (_cmd_query, ["data", "save-to"]),
    "study": (_cmd_study, ["csv", "airports", "output", *_FIT_OPTIONS, "prices"]),
    "ingest": (_cmd_ingest, ["csv", "output"]),
    "load": (_cmd_load, ["csv", "output", "tolerance"]),
    "explore": (_cmd_explore, ["data", "output"]),
    "split": (_cmd_split, ["data", "output"]),
    "pin": (_cmd_pin, ["data", "output", "admit"]),
    "corrections": (_cmd_corrections, ["pinned", "output", "since"]),
    "train": (_cmd_train, [*_TRAINING_OPTIONS, "output", "classifier", "prices"]),
    "compare": (_cmd_compare, [*_TRAINING_OPTIONS, "output", "prices"]),
    "choose": (_cmd_choose, [*_TRAINING_OPTIONS, "output", "like"]),
    "calibrate": (_cmd_calibrate, [*_TRAINING_OPTIONS, "output"]),
    "grow": (_cmd_grow, [*_TRAINING_OPTIONS_WITHOUT_DEPTH, "output", "prices"]),
    "turnaround": (_cmd_turnaround, ["data", *_FIT_OPTIONS, "output", "prices"]),
    "search": (_cmd_search, [*_TRAINING_OPTIONS_WITHOUT_DEPTH, "output", "max-trials"]),
    "sweep": (
        _cmd_sweep,
        [*_TRAINING_OPTIONS, "output", "grid", "rank-by", "prices", "max-trials"],
    ),
    "tune": (_cmd_tune, [*_TRAINING_OPTIONS, "registry", "prices"]),
    "retrain": (
        _cmd_retrain,
        ["data", "registry", "features", *_FIT_OPTIONS, "prices"],
    ),
    "evaluate": (_cmd_evaluate, ["models", "flights", "output", "prices"]),
    "predict": (_cmd_predict, ["model", "flights", "output"]),
    "score": (_cmd_score, ["data", "registry", "output"]),
    "answer": (_cmd_answer, [*_STREAMING_OPTIONS, "registry"]),
    "stream": (_cmd_stream, _STREAMING_OPTIONS),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="offblock", description="Flight-delay analytics on Spark"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the ready-made queries.")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    subparsers.choices["query"].add_argument(
        "name", choices=list(catalog()), metavar="NAME"
    )
    subparsers.choices["stream"].add_argument("job", choices=list(_STREAMING_JOBS))
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in catalog().items():
            print(f"{name:34}{inspect.getdoc(query).splitlines()[0]}")
        return

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("offblock").setLevel(logging.INFO)
    spark = session_builder(f"offblock {args.command}").getOrCreate()
    try:
        args.run(spark, args).show(truncate=40)
    except SearchStopped as exc:
        print(f"{exc}. Run the same command again to go on.")
    except InputValidationError as exc:
        parser.exit(1, f"offblock: {exc}\n")
