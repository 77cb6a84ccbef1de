"""Min-max scaling and assembly of feature columns into the classifiers' input vector."""

from collections.abc import Iterable, Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasInputCols
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offblock.functions.numeric import ZERO_TOLERANCE
from offblock.ml.persistence import StagePersistenceMixin

# Temporary column holding ``features`` as an array. The stage that consumes it also drops it.
SCALED_VALUES_COL = "_scaled_values"


class RangeScalerModel(Model, HasInputCols, StagePersistenceMixin):
    """Adds the scaled ``features`` vector. Values outside the training range are not clipped."""

    lows = Param(Params._dummy(), "lows", "the training minimum of each column")
    spans = Param(Params._dummy(), "spans", "what each column is divided by")
    addsValues = Param(
        Params._dummy(), "addsValues", "whether the plain array is added too"
    )

    def __init__(
        self,
        columns: Sequence[str] = (),
        lows: Sequence[float] = (),
        spans: Sequence[float] = (),
    ) -> None:
        super().__init__()
        self._set(inputCols=list(columns), lows=list(lows), spans=list(spans))
        self._setDefault(addsValues=False)

    def with_values(self) -> "RangeScalerModel":
        """Return a copy that also adds ``SCALED_VALUES_COL``. Spark prunes the vector if unused."""
        return self.copy({self.addsValues: True})

    def scaled_values(self) -> Column:
        """Return the scaled input columns as a single array column."""
        scaling_params = zip(
            self.getOrDefault(self.lows), self.getOrDefault(self.spans), strict=True
        )
        return _build_array_expr(
            f"({expr} - {low!r}D) / {span!r}D"
            for expr, (low, span) in zip(
                _cast_to_double_exprs(self.getInputCols()), scaling_params, strict=True
            )
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        attrs = [{"idx": i, "name": name} for i, name in enumerate(self.getInputCols())]
        metadata = {"ml_attr": {"attrs": {"numeric": attrs}, "num_attrs": len(attrs)}}
        scaled_array = self.scaled_values()
        vector = array_to_vector(scaled_array).alias("features", metadata=metadata)
        extra_cols = (
            [scaled_array.alias(SCALED_VALUES_COL)]
            if self.getOrDefault(self.addsValues)
            else []
        )
        return dataset.select("*", vector, *extra_cols)


class RangeScaler(Estimator, HasInputCols, StagePersistenceMixin):
    """Fits a min-max scaler that maps each column's training range to [0, 1].

    A constant column is only shifted to 0, so different values at inference time remain
    distinguishable. Spark's ``MinMaxScaler`` would map every value to 0.5.
    """

    def __init__(self, columns: Sequence[str] = ()) -> None:
        super().__init__()
        self._set(inputCols=list(columns))

    def _fit(self, dataset: DataFrame) -> RangeScalerModel:
        input_exprs = _cast_to_double_exprs(self.getInputCols())
        lows, spans = dataset.agg(
            _build_array_expr(f"zeroifnull(min({expr}))" for expr in input_exprs),
            _build_array_expr(
                f"zeroifnull(max({expr}) - min({expr}))" for expr in input_exprs
            ),
        ).first()
        spans = [span if span >= ZERO_TOLERANCE else 1.0 for span in spans]
        return RangeScalerModel(self.getInputCols(), lows, spans)


def _cast_to_double_exprs(columns: Sequence[str]) -> list[str]:
    return [f"double(`{name}`)" for name in columns]


def _build_array_expr(expressions: Iterable[str]) -> Column:
    """Build an array column from SQL strings, which takes one JVM call instead of hundreds."""
    return F.expr(f"array({', '.join(expressions)})")
