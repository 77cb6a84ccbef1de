"""Per-model evaluation metrics and misclassification costs for logged forecasts."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, to_date, trunc, when, zeroifnull

from offblock.functions import metrics
from offblock.functions.metrics import CONFUSION_CELLS, ErrorCosts
from offblock.operators import sketches
from offblock.operators.classification import confusion_totals, compare_model_errors
from offblock.operators.curves import ThresholdSweep
from offblock.operators.distances import ks_distance_from_baseline
from offblock.operators.grouping import latest_per_key
from offblock.operators.joins import Lookup
from offblock.plans.rules import FORECAST_COSTS
from offblock.sources.workspace import checkpoint

LABEL_COUNT_NAMES = {"positives": "delayed_rows", "negatives": "punctual_rows"}


def build_metric_columns(costs: ErrorCosts = FORECAST_COSTS) -> dict[str, Column]:
    """Return the metrics derived from a confusion matrix, keyed by report column name."""
    return {
        "scored_rows": metrics.evaluated_count(),
        "delayed_rows": metrics.positive_count(),
        "f1": metrics.f1(),
        "balanced_accuracy": metrics.balanced_accuracy(),
        "expected_cost": costs.per_row(),
        "flag_none_cost": costs.flagging_none().per_row(),
        "flag_all_cost": costs.flagging_all().per_row(),
    }


def pivot_scenario_costs(error_costs: DataFrame) -> DataFrame:
    """Pivot each ``scenario`` to a ``prices`` struct with the cost of each confusion matrix cell.

    Costs are decimals with scale 2. Missing cells default to zero.
    """
    cost = col("cost").cast("decimal(38, 2)")
    cell_costs = (
        zeroifnull(F.max(when(metrics.in_confusion_cell(c), cost))).alias(c)
        for c in CONFUSION_CELLS
    )
    return error_costs.groupBy("scenario").agg(struct(*cell_costs).alias("prices"))


def cost_scenarios(error_costs: DataFrame) -> Iterator[tuple[str, ErrorCosts]]:
    """Yield the name and error costs of each scenario in the cost table."""
    for scenario, cell_costs in pivot_scenario_costs(error_costs).toLocalIterator():
        yield scenario, ErrorCosts(*cell_costs)


def metrics_by_origin(scores: DataFrame, flights: DataFrame) -> DataFrame:
    """Compute confusion counts, F1, expected cost and ROC AUC per model and origin."""
    labelled_df = scores.select(
        "flight_id", "model", "label", "score", "prediction"
    ).dropna()
    origin_lookup = Lookup.of(flights.select("flight_id", "origin"), "flight_id")
    joined_df = checkpoint(origin_lookup.attach(labelled_df, "inner").drop("flight_id"))

    group_keys = ["model", "origin"]
    auc_df = ThresholdSweep(joined_df, group_keys).roc_area()
    metrics_df = confusion_totals(joined_df, group_keys).withColumns(
        build_metric_columns()
    )
    return metrics_df.join(auc_df, group_keys).select(
        *group_keys, *CONFUSION_CELLS, "f1", "expected_cost", "roc_auc"
    )


def compare_forecast_errors(scores: DataFrame) -> DataFrame:
    """Compare models pairwise on shared flights, using each model's latest labelled forecast."""
    sort_keys = ["scored_at", "score_id"]
    labelled_df = scores.select(
        "flight_id", "model", "label", "prediction", *sort_keys
    ).dropna()
    latest_df = latest_per_key(labelled_df, ["flight_id", "model"], sort_keys)
    comparison_df = compare_model_errors(
        latest_df, "flight_id", "model", FORECAST_COSTS
    )
    return comparison_df.withColumnRenamed("shared_items", "shared_flights")


def _with_month(scores: DataFrame) -> DataFrame:
    return scores.withColumn("month_start", trunc(to_date("scored_at"), "month"))


def approx_monthly_roc_auc(scores: DataFrame) -> DataFrame:
    """Estimate ROC AUC per model and scoring month."""
    auc_df = sketches.approx_roc_auc_by_group(
        _with_month(scores), ["model", "month_start"]
    )
    return auc_df.withColumnsRenamed(LABEL_COUNT_NAMES)


def score_drift(scores: DataFrame) -> DataFrame:
    """Compute each model's KS distance between monthly unlabelled scores and all labelled scores.

    Live scores need no labels, so drift can be detected long before model quality can be measured.
    """
    live_month = when(isnull("label"), col("month_start"))
    samples_df = _with_month(scores).withColumn("month_start", live_month)
    drift_df = ks_distance_from_baseline(samples_df, "model", "month_start", "score")
    column_renames = {
        "sample_rows": "live_rows",
        "sample_mean": "live_mean",
        "distance": "drift",
    }
    return drift_df.withColumnsRenamed(column_renames)


def quantile_cost_curve(scores: DataFrame) -> DataFrame:
    """Compute each model's exact cost at 101 thresholds, one per score percentile."""
    confusion_df = sketches.confusion_at_quantiles(scores, "model", steps=100)
    return confusion_df.withColumns(build_metric_columns()).select(
        "model",
        col("step").alias("percent"),
        "scored_rows",
        "threshold",
        "tp",
        "fn",
        "fp",
        "expected_cost",
    )
