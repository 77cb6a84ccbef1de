"""Persistable pipeline stages that apply caller-supplied functions or join lookup tables."""

from collections.abc import Callable, Sequence
from pkgutil import resolve_name
from typing import NamedTuple

from pyspark.ml import Model, Transformer
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from offblock.ml.persistence import StagePersistenceMixin, StageWriter
from offblock.operators.joins import Lookup


class ColumnRule(NamedTuple):
    """Derives the ``output`` column by applying ``function`` to the ``source`` column."""

    output: str
    source: str
    function: Callable[[Column], Column]


class FunctionStage(Transformer, StagePersistenceMixin):
    """Applies column rules, then a DataFrame transform.

    Both only build query plans, so rows stay in the JVM. Functions are persisted by import path,
    not as code, so they must be defined at the top level of a module that is importable wherever
    the stage is loaded.
    """

    columnRules = Param(
        Params._dummy(), "columnRules", "output, source and function of each rule"
    )
    tableFunction = Param(
        Params._dummy(), "tableFunction", "import path of the table function"
    )

    def __init__(
        self,
        column_rules: Sequence[ColumnRule] = (),
        table_function: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        super().__init__()
        self._set(
            columnRules=[
                [output_col, source_col, get_import_path(func)]
                for output_col, source_col, func in column_rules
            ],
            tableFunction=get_import_path(table_function) if table_function else "",
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        for output_col, source_col, func_path in self.getOrDefault(self.columnRules):
            dataset = dataset.withColumn(
                output_col, resolve_name(func_path)(col(source_col))
            )
        table_func_path = self.getOrDefault(self.tableFunction)
        return resolve_name(table_func_path)(dataset) if table_func_path else dataset


def get_import_path(obj: Callable) -> str:
    """Return the ``module:qualname`` import path used to persist a function or class."""
    qualname = getattr(obj, "__qualname__", "<unnamed>")
    if "<" in qualname:
        raise ValueError(
            f"{obj!r} cannot be saved; define it at the top level of a module"
        )
    return f"{obj.__module__}:{qualname}"


class LookupSpec(NamedTuple):
    """Joins the named ``lookup`` on the ``source`` column and stores its value as ``output``."""

    output: str
    source: str
    lookup: str


class LookupStage(Model, StagePersistenceMixin):
    """Adds columns by joining lookup tables, which are saved as Parquet with the stage.

    ``table`` is the union of all lookups, with columns ``lookup``, ``lookup_key`` and ``value``
    and one row per lookup and key. Null or unmatched keys get ``default``.
    """

    uses = Param(
        Params._dummy(), "uses", "output, source and lookup of each added column"
    )
    default = Param(Params._dummy(), "default", "the value for a key that has none")

    def __init__(
        self,
        table: DataFrame | None = None,
        uses: Sequence[LookupSpec] = (),
        default: float | str | None = None,
    ) -> None:
        super().__init__()
        self.table = table
        self._lookups: dict[str, Lookup] = {}
        self._set(uses=[list(spec) for spec in uses], default=default)

    def _measure(self) -> dict[str, Lookup]:
        lookup_names = {
            lookup_name for _, _, lookup_name in self.getOrDefault(self.uses)
        }
        return Lookup.each_of(self.table, "lookup", lookup_names, "lookup_key")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        self._lookups = self._lookups or self._measure()
        specs = self.getOrDefault(self.uses)
        output_cols = [output_col for output_col, _, _ in specs]
        joined_df = dataset = dataset.drop(*output_cols)
        for output_col, source_col, lookup_name in specs:
            joined_df = (
                self._lookups[lookup_name]
                .renamed(lookup_key=source_col, value=output_col)
                .attach(joined_df)
            )
        default = lit(self.getOrDefault(self.default))
        filled_cols = (
            coalesce(output_col, default).alias(output_col)
            for output_col in output_cols
        )
        return joined_df.select(*dataset.columns, *filled_cols)

    def write(self) -> StageWriter:
        return _LookupStageWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _LookupStageReader(cls)


class _LookupStageWriter(StageWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.table.write.parquet(f"{path}/table")


class _LookupStageReader(DefaultParamsReader):
    def load(self, path: str) -> LookupStage:
        stage = super().load(path)
        stage.table = self.sparkSession.read.parquet(f"{path}/table")
        return stage
