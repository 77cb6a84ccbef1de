"""Test the number of input scans and the statistics collected when preparing training sets."""

from datetime import date

from pyspark.sql.functions import col, expr, lit, udf

from offblock.ml import training


def test_training_set_preparation_scans_input_three_times(spark, trainer, split):
    rows_read = spark.sparkContext.accumulator(0)
    count_reads_udf = udf(
        lambda _: rows_read.add(1) or True, "boolean"
    ).asNondeterministic()
    [training_set] = trainer.training_sets(
        split.train.filter(count_reads_udf("flight_id")), [lit(True)], True
    )
    assert rows_read.value == 3 * training_set.size


def test_invalid_labels_affect_max_date_but_not_class_counts(spark):
    labels = [0, 1, 1, None, 7, 0]
    dates = [date(2020, month, 1) for month in range(1, 6)] + [None]
    df = spark.createDataFrame(list(zip(labels, dates)), "label int, day date")
    fit_filters = [lit(True), col("label") == 1, lit(False)]
    class_counts = [{0: 2, 1: 2}, {1: 2}, {}]
    assert training._collect_fit_stats(df, fit_filters, col("day")) == (
        6,
        class_counts,
        [dates[4], dates[2], None],
    )
    assert training._collect_fit_stats(df, fit_filters, expr("NULL")) == (
        6,
        class_counts,
        [None] * 3,
    )
    assert training._collect_fit_stats(df.limit(0), fit_filters, col("day")) == (
        0,
        [{}] * 3,
        [None] * 3,
    )
