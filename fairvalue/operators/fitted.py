"""Panel preparation as an estimator: fitted on some rows, stored, and applied to others.

A fitted preparation is three small tables, keyed by run: the gaps that a row may have, the
price line of each kept item, and the items that a model reads, in order. Reports that
the preparation has never seen get their features from these tables alone.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairvalue.operators import prepare as PR

TABLES = ("runs", "lines", "features")


class PanelPreparation(Estimator):
    """Prepares panel rows for a price model; ``keys`` identify a run, as in :class:`prepare.Preparation`."""

    def __init__(self, keys: list[str] = PR.UNIVERSE):
        super().__init__()
        self.keys = list(keys)

    def _fit(self, dataset: DataFrame) -> FittedPreparation:
        panel = PR.with_params(dataset, self.keys)
        return FittedPreparation.of(PR.Preparation(panel, self.keys, on_empty_item="flag"))


class FittedPreparation(Model):
    """Applies what was learned from the rows of each run to any reports of that run."""

    def __init__(self, runs: DataFrame, lines: DataFrame, features: DataFrame):
        super().__init__()
        self.runs, self.lines, self.features = runs, lines, features
        self.keys = [c for c in runs.columns if c != "row_allowed"]

    @classmethod
    def of(cls, prep: PR.Preparation) -> FittedPreparation:
        """State of a preparation that used price lines to fill gaps; failed runs have none."""
        runs = prep.rows.groupBy(*prep.keys).agg(F.first("row_allowed").alias("row_allowed"))
        return cls(runs, prep.imputer_fit, prep.selected)

    def save(self, path: str) -> None:
        for name in TABLES:
            getattr(self, name).write.mode("overwrite").parquet(f"{path}/{name}")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FittedPreparation:
        return cls(*(spark.read.parquet(f"{path}/{name}") for name in TABLES))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        """Add ``values`` and ``features`` to rows with ``items`` and a ``price``.

        Rows with more gaps than their run allows are left out, as are rows of unknown runs.
        """
        rows = dataset.join(F.broadcast(self.runs), self.keys)
        flagged = PR.drop_sparse_rows(rows, self.keys, self.lines.withColumn("kept", F.lit(True)))
        kept = flagged.filter("kept").drop("missing_items", "width", "kept", "kept_items", "row_allowed")
        return PR.normalize_rows(PR.impute_by_price(kept, self.keys, self.lines), self.features, self.keys)
