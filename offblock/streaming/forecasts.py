"""Streaming jobs for live forecasts: request scoring, outcome labelling and model monitoring."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, isnotnull, isnull, to_date, when

from offblock.concurrency import run_concurrently
from offblock.functions import metrics
from offblock.ml.inspection import get_feature_names
from offblock.operators.checks import InputValidationError
from offblock.operators.grouping import union_tables
from offblock.operators.joins import Lookup
from offblock.plans import rules
from offblock.plans.feeds import REPORT_ORDER, validate_requests, get_latest_reports
from offblock.plans.turnaround import TURNAROUND_INPUTS
from offblock.sources.workspace import checkpoint
from offblock.streaming.job import StreamJob

_FORECAST_COLUMNS = ("score_id", "flight_id", "model", "score", "prediction")


class RequestScorer(StreamJob):
    """Scores forecast requests with a model that uses only schedule features.

    Invalid requests get the status ``rejected``. A duplicate request upserts the same values
    again, so the job is idempotent and needs no deduplication state.
    """

    feeds = ("flight_requests",)

    def __init__(
        self, spark: SparkSession, output_dir: str, model: PipelineModel
    ) -> None:
        super().__init__(spark, output_dir)
        if unavailable_features := set(get_feature_names(model)) & {
            *rules.OUTCOME_INPUTS,
            *TURNAROUND_INPUTS,
        }:
            raise InputValidationError(
                f"The model needs inputs that no request has: {sorted(unavailable_features)}"
            )
        self._model = model
        self._answers = self._table(
            "answers",
            "request_id long, flight_id long, status string, score double, prediction int",
            ["request_id"],
        )

    def prepare(self, requests: DataFrame) -> DataFrame:
        return requests.drop("requested_at")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        requests = checkpoint(validate_requests(batch_df))
        scored_df = self._model.transform(requests.filter(isnull("fault")))
        responses = union_tables([scored_df, requests.filter(isnotnull("fault"))])
        status = when(isnull("fault"), "scored").otherwise("rejected")
        self._answers.upsert(responses.withColumn("status", status), batch_id)

    def result(self) -> DataFrame:
        return self._answers.read()


class ForecastOutcomes(StreamJob):
    """Joins live forecasts with the ground-truth label from each flight's latest report.

    Forecasts and reports may arrive in either order, and corrections update labels that were
    already emitted, which a stream-stream join cannot do.
    """

    feeds = ("flight_scores", "flight_reports")

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self._outcomes = self._table(
            "outcomes",
            "flight_id long, reported_at timestamp_ntz, report_id long, label int",
            ["flight_id"],
            ranged_by="flight_id",
        )
        self._forecasts = self._table(
            "labelled_forecasts",
            "score_id long, flight_id long, model string, score double, prediction int, "
            "report_id long, label int",
            ["score_id"],
            ranged_by="flight_id",
        )

    def prepare(self, scores: DataFrame, reports: DataFrame) -> DataFrame:
        forecasts = scores.filter(isnull("label")).select(*_FORECAST_COLUMNS)
        outcomes = reports.select(
            "flight_id", *REPORT_ORDER, rules.is_delayed().alias("label")
        )
        return union_tables([forecasts, outcomes])

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = checkpoint(batch_df)
        affected_keys = batch_df.select("flight_id").distinct()
        new_reports = batch_df.filter(isnotnull("report_id")).select(
            *self._outcomes.schema.names
        )
        outcomes = checkpoint(
            get_latest_reports(
                new_reports.unionByName(self._outcomes.before(batch_id, affected_keys))
            )
        )

        stored_forecasts = self._forecasts.before(
            batch_id, new_reports.select("flight_id").distinct()
        )
        forecasts = union_tables(
            [stored_forecasts, batch_df.filter(isnotnull("score_id"))]
        )
        labelled_df = Lookup.of(outcomes, "flight_id").attach(
            forecasts.select(*_FORECAST_COLUMNS).dropDuplicates(["score_id"])
        )
        run_concurrently(
            self.spark,
            lambda: self._outcomes.upsert(outcomes, batch_id),
            lambda: self._forecasts.upsert(labelled_df, batch_id),
        )

    def result(self) -> DataFrame:
        return self._forecasts.read()


class ModelMonitor(StreamJob):
    """Tracks daily volume, failures, F1 and cost per model. State is one row per model and day."""

    feeds = ("flight_scores",)
    output_mode = "update"

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self._days = self._table(
            "daily_figures",
            "model string, score_date date, scored_rows long, failed_rows long, "
            "tp long, fn long, fp long, tn long, f1 double, expected_cost double",
            ["model", "score_date"],
        )

    def prepare(self, scores: DataFrame) -> DataFrame:
        daily_counts = scores.groupBy(
            "model", to_date("scored_at").alias("score_date")
        ).agg(
            count("*").alias("scored_rows"),
            count_if(isnull("score") | isnull("prediction")).alias("failed_rows"),
            *metrics.confusion_counts(),
        )
        f1 = when(metrics.evaluated_count() > 0, metrics.f1())
        return daily_counts.withColumns(
            {"f1": f1, "expected_cost": rules.FORECAST_COSTS.per_row()}
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        # Spark commits state only if the batch is evaluated, so force it even on a no-op replay.
        self._days.upsert(checkpoint(batch_df), batch_id)

    def result(self) -> DataFrame:
        return self._days.read()
