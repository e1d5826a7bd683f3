"""A random forest fitted in parts.

MLlib grows all trees of a forest together, level by level, and every partition of the rows sends dense
split statistics for every open node. For deep trees that is far more data than the rows. So the forest is
fitted as several smaller ones, each on one partition, at the same time: statistics stay where they are made and
the trees, not the rows, are spread over the cluster. This needs training rows that fit one task; ``region_forest`` takes more.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.operators.region_forest import RegionForestModel
from pricelens.session import fresh_work_path


def at_once(work: Callable, parts: Iterable) -> list:
    """What ``work`` returns for each of ``parts``, in their order, done at the same time.

    One part alternates between short tasks and the driver, so even a thread for each leaves no core overloaded.
    """
    parts = list(parts)
    with ThreadPoolExecutor(max(1, len(parts))) as pool:
        return list(pool.map(inheritable_thread_target(work), parts))


class Forest(NamedTuple):
    """The mean of all trees of several MLlib forests, or of one grown by regions."""

    parts: list[RandomForestRegressionModel | RegionForestModel]

    def transform(self, rows: DataFrame, features: str, prediction: str) -> DataFrame:
        """Add the column ``prediction`` from the vectors in ``features``."""
        trees = [part.getNumTrees for part in self.parts]
        names = [f"{prediction}_{i}" for i in range(len(trees))]
        for part, name in zip(self.parts, names):
            rows = part.copy().setFeaturesCol(features).setPredictionCol(name).transform(rows)
        total = sum((F.col(name) * count for name, count in zip(names, trees)), F.lit(0.0))
        return rows.withColumn(prediction, total / sum(trees)).drop(*names)

    def importances(self) -> list[float]:
        """How much each feature lowers the squared error, over all trees; the shares add up to 1."""
        weighted = [part.featureImportances.toArray() * part.getNumTrees for part in self.parts]
        summed = sum(weighted)
        return (summed / (summed.sum() or 1)).tolist()

    def save(self, folder: str) -> None:
        at_once(lambda i: self.parts[i].write().overwrite().save(f"{folder}/part-{i}"), range(len(self.parts)))

    def thresholds(self, spark: SparkSession) -> list[dict[int, list[float]]]:
        """For each part, the values at which its trees split each numeric feature, in order.

        A part tries as many values as it has bins. The nodes are saved and looked through by Spark, as a forest can have millions.
        """
        if isinstance(self.parts[0], RegionForestModel):
            return [dict(enumerate(part.shape["cuts"])) for part in self.parts]
        folder, found = fresh_work_path(spark, "forests"), []
        self.save(folder)
        for i in range(len(self.parts)):
            splits = spark.read.parquet(f"{folder}/part-{i}/data").select("nodeData.split.*").where("featureIndex >= 0")
            values = splits.groupBy("featureIndex").agg(F.sort_array(F.collect_set(F.get("leftCategoriesOrThreshold", F.lit(0)))).alias("at"))
            found.append({r["featureIndex"]: r["at"] for r in values.collect()})
        return found


def load_forest(folder: str, parts: int) -> Forest:
    """A saved forest; ``parts`` is their number if it was fitted in parts."""
    first = DefaultParamsReader.loadParamsInstance(f"{folder}/part-0", SparkSession.active())
    if isinstance(first, RegionForestModel):
        return Forest([first])
    return Forest([first, *at_once(lambda i: RandomForestRegressionModel.load(f"{folder}/part-{i}"), range(1, parts))])


def fit_in_parts(rows: DataFrame, learner: RandomForestRegressor, parts: int) -> Forest:
    """Fit ``learner``'s trees as up to ``parts`` forests at once, each with a seed of its own.

    ``rows`` should lie in one partition, sorted if the trees must not depend on the input's files.
    """
    trees = learner.getNumTrees()
    sizes = [trees // parts + (i < trees % parts) for i in range(min(parts, trees))]
    learners = [learner.copy({learner.numTrees: size, learner.seed: learner.getSeed() + i}) for i, size in enumerate(sizes)]
    rows = rows.cache()
    try:
        rows.count()
        return Forest(at_once(lambda one: one.fit(rows), learners))
    finally:
        rows.unpersist()
