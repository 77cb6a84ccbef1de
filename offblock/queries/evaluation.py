"""Queries that compute evaluation metrics and costs for the models in the forecast log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from offblock.functions.metrics import CONFUSION_CELLS
from offblock.operators import classification
from offblock.operators.curves import ThresholdSweep
from offblock.operators.histograms import binned_density
from offblock.plans import forecasts
from offblock.plans.rules import FORECAST_COSTS
from offblock.sources.tables import load_table

_BY_MODEL = ["model"]


def _load_confusion_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return classification.confusion_totals(
        load_table(spark, data_dir, "flight_scores"), _BY_MODEL
    )


def _load_threshold_sweep(spark: SparkSession, data_dir: str) -> ThresholdSweep:
    return ThresholdSweep(load_table(spark, data_dir, "flight_scores"), _BY_MODEL)


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix, as counts and proportions."""
    return classification.confusion_cells(
        _load_confusion_totals(spark, data_dir), _BY_MODEL
    )


def model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's F1 for the delayed class and its balanced accuracy."""
    metrics = _load_confusion_totals(spark, data_dir).withColumns(
        forecasts.build_metric_columns()
    )
    return metrics.select(
        "model", "scored_rows", *CONFUSION_CELLS, "f1", "balanced_accuracy"
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's per-class precision, recall and F1, plus accuracy and both averages."""
    return classification.class_report(
        _load_confusion_totals(spark, data_dir), _BY_MODEL
    )


def expected_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's expected cost per flight with the flag-none and flag-all baselines."""
    cost_columns = ["expected_cost", "flag_none_cost", "flag_all_cost"]
    metrics = _load_confusion_totals(spark, data_dir).withColumns(
        forecasts.build_metric_columns()
    )
    return metrics.select("model", "scored_rows", *cost_columns)


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision-recall curve, using every distinct score as a threshold."""
    return _load_threshold_sweep(spark, data_dir).precision_recall_curve()


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ROC curve, dropping redundant points."""
    return _load_threshold_sweep(spark, data_dir).roc_curve()


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC."""
    return (
        _load_threshold_sweep(spark, data_dir)
        .roc_area()
        .withColumnsRenamed(forecasts.LABEL_COUNT_NAMES)
    )


def cost_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's expected cost at every threshold and mark the minimum."""
    return _load_threshold_sweep(spark, data_dir).cost_curve(FORECAST_COSTS)


def cheapest_threshold_by_scenario(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each model's minimum-cost threshold for every scenario in the error cost table."""
    scenarios = forecasts.cost_scenarios(load_table(spark, data_dir, "error_costs"))
    best_thresholds = _load_threshold_sweep(spark, data_dir).cheapest_by_scenario(
        scenarios
    )
    flagged_rows = (col("tp") + col("fp")).alias("flagged_rows")
    return best_thresholds.select(
        "model", "scenario", "threshold", flagged_rows, "expected_cost"
    )


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly drift of each model's live scores from its evaluation scores."""
    return forecasts.score_drift(load_table(spark, data_dir, "flight_scores"))


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's calibration curve: predicted probability against observed rate."""
    return classification.calibration_curve(
        load_table(spark, data_dir, "flight_scores"), _BY_MODEL
    )


def model_quality_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's metrics per origin, to find airports where it underperforms."""
    scores = load_table(spark, data_dir, "flight_scores")
    return forecasts.metrics_by_origin(scores, load_table(spark, data_dir, "flights"))


def model_error_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the errors that switching models would fix or introduce, and the cost impact."""
    return forecasts.compare_forecast_errors(
        load_table(spark, data_dir, "flight_scores")
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's monthly ROC AUC in a single pass, without sorting."""
    return forecasts.approx_monthly_roc_auc(
        load_table(spark, data_dir, "flight_scores")
    )


def approx_cost_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's cost curve, downsampled to 101 points for plotting."""
    return forecasts.quantile_cost_curve(load_table(spark, data_dir, "flight_scores"))


def approx_score_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the kernel density of each model's scores to within 0.0001 / bandwidth."""
    curves = binned_density(
        load_table(spark, data_dir, "flight_scores"), _BY_MODEL, "score"
    )
    return curves.withColumnRenamed("value_count", "scored_rows")
