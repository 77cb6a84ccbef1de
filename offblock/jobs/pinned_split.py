"""A train/test split that stays stable as the flight table grows and is corrected.

Re-splitting after new flights arrive would leak test rows into the training set and make old and
new models incomparable. Instead, the split's ids are persisted once and joined to the flights.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from offblock.operators.checks import InputValidationError
from offblock.operators.differences import diff_cells
from offblock.plans import rules
from offblock.plans.splits import (
    MODELLING_COLUMNS,
    TrainTestSplit,
    with_incremental_split,
    parts,
    with_split,
)
from offblock.sources.bucketed import BucketedTable, compute_num_buckets


class PinnedSplit:
    """Manages a folder's ``split_ids`` and ``flights`` tables, co-bucketed by ``flight_id``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._ids = BucketedTable(spark, f"{folder}/split_ids", "flight_id")
        self._flights = BucketedTable(spark, f"{folder}/flights", "flight_id")

    def is_pinned(self) -> bool:
        """Return whether the split's ids have been persisted."""
        return self._ids.exists()

    def pin(self, flights: DataFrame) -> None:
        """Split the flights used for modelling and permanently store each id, split and label."""
        if self.is_pinned():
            raise InputValidationError(f"{self._ids.folder} holds a split already")
        self._ids.publish(
            _select_pinned_columns(with_split(flights)),
            compute_num_buckets(flights.count()),
        )

    def update(self, flights: DataFrame) -> None:
        """Write a new snapshot of the flight table. This is the only step that shuffles it.

        If the table needs more buckets, the ids are rebucketed to match. A failure between the two
        writes forces readers to shuffle until the next update, but does not affect the results.
        """
        num_buckets = max(self._ids.buckets, compute_num_buckets(flights.count()))
        self._flights.publish(flights, num_buckets)
        if num_buckets > self._ids.buckets:
            self._ids.publish(self._ids.read(), num_buckets)

    def admit(self) -> int:
        """Assign a split to stored flights that are usable but unassigned, and return their count.

        Existing assignments never change, so no test row leaks into training. The test fraction
        stays exact for each saved label, however small the incoming batches are.
        """
        ids = self._ids.read()
        flights = self._flights.read()
        unassigned = flights.join(ids.hint("shuffle_hash"), "flight_id", "left_anti")
        if new_count := unassigned.filter(rules.is_usable()).count():
            existing_label_counts = dict(ids.groupBy("saved_label").count().collect())
            new_ids = _select_pinned_columns(
                with_incremental_split(unassigned, existing_label_counts)
            )
            self._ids.publish(ids.unionByName(new_ids), self._flights.buckets)
        return new_count

    def rows(self) -> DataFrame:
        """Return each pinned id with its ``split``, ``saved_label``, and current label and columns.

        A flight keeps its row even if cleaning would now filter it out. Flights deleted from the
        table have null values. Flights that were never pinned are excluded.
        """
        ids = self._ids.read()
        flights = self._flights.read()
        # A hash join avoids sorting: each task hashes one bucket of ids and streams its flights.
        joined = ids.hint("shuffle_hash").join(flights, "flight_id", "left")
        flight_columns = flights.drop("flight_id").columns
        return joined.select(
            *ids.columns, rules.is_delayed().alias("label"), *flight_columns
        )

    def for_modelling(self) -> TrainTestSplit:
        """Return the training and test rows that are still usable, with their current labels."""
        usable = self.rows().filter(rules.is_usable())
        return parts(usable.select(*MODELLING_COLUMNS, "label", "split"))

    def changes(self) -> DataFrame:
        """Count the total, relabelled and unusable flights in each split."""
        return (
            self.rows()
            .groupBy("split")
            .agg(
                count("*").alias("flights"),
                count_if(col("label") != col("saved_label")).alias("relabelled"),
                count_if(~rules.is_usable()).alias("unusable"),
            )
        )

    def corrections(self, since: int | None = None) -> DataFrame:
        """Return every changed value of a pinned flight, along with the flight's ``split``.

        This shows which training or test data is now stale. Versions are numbered from 1; if
        ``since`` is omitted, the latest version is compared with the previous one.
        No shuffle is needed unless the bucket count increased between the two versions.
        """
        current = self._flights.read()
        previous = self._flights.read(
            self._flights.versions()[-2:][0] if since is None else since
        )
        splits = self._ids.read().select("flight_id", "split").hint("shuffle_hash")
        return diff_cells(
            splits.join(previous, "flight_id"), current, "flight_id", ["split"]
        )


def _select_pinned_columns(split_df: DataFrame) -> DataFrame:
    return split_df.select("flight_id", "split", col("label").alias("saved_label"))
