"""A random forest for more training rows than one task can hold.

Few splits, which all trees share, divide the rows into regions. Each region goes to a task of its own, which
grows the rest of every tree there from a bootstrap sample of its rows. So no tree is ever whole in one place: the trees are a table, with a
row for each region and tree, and rows are priced where the trees of their region are.

Splits compare features with fixed cuts. Rows between the same cuts in every feature share a cell and a price. A tree uses a
few of the cuts; other trees use those between, so that their mean follows the features closely.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml import Model
from pyspark.ml.feature import Bucketizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.ml.param.shared import HasFeaturesCol, HasPredictionCol
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.session import fresh_work_path

# A node is a leaf where ``feature`` is -1. Else cells up to ``cut`` go to the node ``below``, the others to the next one.
TREES = "region long, tree int, feature array<byte>, cut array<short>, below array<int>, value array<double>, gains array<double>"
# The least share of its cells that a shared split leaves on either side, if it can.
LEAST_SHARE = 0.25


def cuts_between(values: np.ndarray, bins: int) -> list[float]:
    """Up to ``bins - 1`` cuts that divide the values evenly, each halfway between two of them; 0 if these are all alike."""
    different = np.unique(values[np.isfinite(values)])
    if len(different) > bins:
        at = np.quantile(values[np.isfinite(values)], np.arange(1, bins) / bins, method="lower")
        below = np.unique(np.searchsorted(different, at))
        below = below[below < len(different) - 1]
    else:
        below = np.arange(len(different) - 1)
    return ((different[below] + different[below + 1]) / 2).tolist() or [0.0]


class Cells:
    """Numbers for the combinations of ranges that ``cuts`` make of the features."""

    def __init__(self, cuts: list[list[float]]):
        self.cuts = cuts
        self.bits = (max(map(len, cuts), default=0) + 2).bit_length()
        if self.bits * len(cuts) > 63:
            raise ValueError(f"{len(cuts)} features with up to {max(map(len, cuts))} cuts are too many")

    def mark(self, rows: DataFrame, vector: str, name: str) -> DataFrame:
        """Add each row's cell; a value equal to a cut lies below it, a missing one above all."""
        values, places = ([f"_{kind}{i}" for i in range(len(self.cuts))] for kind in ("value", "place"))
        ranges = [[-math.inf, *[math.nextafter(cut, math.inf) for cut in at], math.inf] for at in self.cuts]
        array = vector_to_array(vector)
        placed = Bucketizer(splitsArray=ranges, inputCols=values, outputCols=places, handleInvalid="keep").transform(
            rows.withColumns({value: array[i] for i, value in enumerate(values)}))
        cell = sum((F.shiftleft(F.col(place).cast("long"), self.bits * i) for i, place in enumerate(places)), F.lit(0).cast("long"))
        return placed.withColumn(name, cell).drop(*values, *places)

    def place(self, cell: F.Column, feature: int) -> F.Column:
        return F.shiftright(cell, self.bits * feature).bitwiseAND(F.lit((1 << self.bits) - 1).cast("long"))

    def places(self, cells: np.ndarray) -> np.ndarray:
        """A row for each feature, with the place of every cell."""
        return np.stack([(cells >> (self.bits * i)) & ((1 << self.bits) - 1) for i in range(len(self.cuts))])


def own_cuts(cuts: int, bins: int, part: int) -> np.ndarray:
    """The positions of up to ``bins - 1`` of a feature's cuts, evenly spread; other parts get others."""
    step = max(1, math.ceil(cuts / (bins - 1)))
    return np.arange(part % step, cuts, step)


def region_of(cells: Cells, splits: dict[int, tuple[int, int]], cell: F.Column, node: int = 1) -> F.Column:
    """The region of a cell. Node n is split into 2n and 2n + 1; a node without a split is a region."""
    if node not in splits:
        return F.lit(node).cast("long")
    feature, cut = splits[node]
    return F.when(cells.place(cell, feature) <= cut, region_of(cells, splits, cell, 2 * node)).otherwise(
        region_of(cells, splits, cell, 2 * node + 1))


def shared_splits(counted: DataFrame, cells: Cells, most: int, tries: int, seed: int) -> tuple[dict[int, tuple[int, int]], np.ndarray]:
    """Splits that leave at most ``most`` cells in a region, where these differ, and by how much each feature lowers the squared error.

    ``counted`` has a row for each cell, with its number of ``rows`` and the ``total`` of their labels.
    """
    splits, gains, draws = {}, np.zeros(len(cells.cuts)), np.random.default_rng(seed)
    crowded = [1]
    while crowded:
        region = region_of(cells, splits, F.col("cell"))
        places = F.posexplode(F.array(*[cells.place(F.col("cell"), i) for i in range(len(cells.cuts))])).alias("feature", "place")
        # A row for each region, feature and range: their number does not follow the number of rows.
        sums = (counted.select(region.alias("region"), "rows", "total", places).where(F.col("region").isin(crowded))
                .groupBy("region", "feature", "place").agg(F.count("*").alias("cells"), F.sum("rows").alias("rows"), F.sum("total").alias("total"))
                .orderBy("region", "feature", "place").toPandas())
        crowded = []
        for node, here in sums.groupby("region"):
            of_one = here[here.feature == 0]
            if of_one.cells.sum() <= most:
                continue
            size, rows, total = of_one.cells.sum(), of_one.rows.sum(), of_one.total.sum()
            below = here.groupby("feature")[["cells", "rows", "total"]].cumsum().assign(feature=here.feature, place=here.place)
            below = below[below.cells < size]
            if below.empty:
                continue
            share = np.minimum(below.cells, size - below.cells) / size
            tried = below.feature.isin(draws.permutation(len(cells.cuts))[:tries])
            if (tried & (share >= LEAST_SHARE)).any():
                below = below[tried & (share >= LEAST_SHARE)]
            else:
                below = below[share == share.max()]
            gain = below.total ** 2 / below.rows + (total - below.total) ** 2 / (rows - below.rows) - total ** 2 / rows
            # Features that divide the rows alike differ by rounding only.
            best = (gain / max(gain.max(), 1e-300)).round(9).to_numpy().argmax()
            feature = int(below.feature.iloc[best])
            splits[int(node)] = feature, int(below.place.iloc[best])
            gains[feature] += max(0.0, gain.iloc[best])
            crowded += [2 * int(node), 2 * int(node) + 1]
    return splits, gains


def grow(places: np.ndarray, rows: np.ndarray, totals: np.ndarray, depth: int, least: int, tries: int, draws: np.random.Generator) -> tuple:
    """A squared-error tree over cells with numbers of rows and totals of labels: its nodes, as in ``TREES``, and each feature's gain.

    Each split tries ``tries`` features and leaves at least ``least`` rows on both sides.
    """
    width, gains = int(places.max(initial=0)) + 1, np.zeros(len(places))
    levels, node, count = [], np.zeros(len(rows), dtype=np.int64), 1
    end = 1
    while count:
        weight, total = np.bincount(node, rows, count), np.bincount(node, totals, count)
        feature, cut, below = np.full(count, -1, np.int8), np.zeros(count, np.int16), np.zeros(count, np.int32)
        best = 1e-9 + 1e-12 * total ** 2 / weight
        tried = draws.random((count, len(places))).argsort(1).argsort(1) < tries
        for i in range(len(places) if len(levels) < depth and width > 1 else 0):
            asked = tried[:, i] & (weight >= 2 * least)
            number = np.cumsum(asked) - 1
            inside = asked[node]
            if not inside.any():
                continue
            key, size = number[node[inside]] * width + places[i][inside], int(number[-1]) + 1
            left = np.bincount(key, rows[inside], size * width).reshape(size, width).cumsum(1)[:, :-1]
            left_total = np.bincount(key, totals[inside], size * width).reshape(size, width).cumsum(1)[:, :-1]
            all_rows, all_total = weight[asked][:, None], total[asked][:, None]
            right = all_rows - left
            gain = np.where((left >= least) & (right >= least),
                            left_total ** 2 / np.maximum(left, 1) + (all_total - left_total) ** 2 / np.maximum(right, 1), -np.inf)
            at = gain.argmax(1)
            gain = gain[np.arange(size), at] - all_total[:, 0] ** 2 / all_rows[:, 0]
            where = np.flatnonzero(asked)
            better = gain > best[where]
            where = where[better]
            best[where], feature[where], cut[where] = gain[better], i, at[better]
        split = feature >= 0
        np.add.at(gains, feature[split], best[split])
        order = np.cumsum(split) - 1
        below[split] = end + 2 * order[split]
        levels.append((feature, cut, below, total / weight))
        stays = split[node]
        places, rows, totals, node = places[:, stays], rows[stays], totals[stays], node[stays]
        node = 2 * order[node] + (places[feature[node], np.arange(len(node))] > cut[node])
        count = 2 * int(split.sum())
        end += count
    return *(np.concatenate(column) for column in zip(*levels)), gains


def mean_price(places: np.ndarray, trees: pd.DataFrame) -> np.ndarray:
    """The mean of what the trees say about each cell."""
    total, every = np.zeros(places.shape[1]), np.arange(places.shape[1])
    least, most = np.full(len(every), np.inf), np.full(len(every), -np.inf)
    for tree in trees.sort_values("tree").itertuples():
        node, moving = np.zeros(len(every), dtype=np.int64), every
        while len(moving):
            moving = moving[tree.feature[node[moving]] >= 0]
            at = node[moving]
            node[moving] = tree.below[at] + (places[tree.feature[at], moving] > tree.cut[at])
        said = tree.value[node]
        total, least, most = total + said, np.minimum(least, said), np.maximum(most, said)
    # Rounding must not carry a mean beyond what was averaged.
    return np.clip(total / len(trees), least, most)


class RegionForestModel(Model, HasFeaturesCol, HasPredictionCol, MLWritable, MLReadable):
    """A fitted forest: ``trees`` as a table, and the cuts, shared splits and importances in ``shape``."""

    def __init__(self, shape: dict | None = None, trees: DataFrame | None = None):
        super().__init__()
        self.shape, self.trees = shape, trees

    def setFeaturesCol(self, name: str) -> RegionForestModel:
        return self._set(featuresCol=name)

    def setPredictionCol(self, name: str) -> RegionForestModel:
        return self._set(predictionCol=name)

    @property
    def getNumTrees(self) -> int:
        return self.shape["trees"]

    @property
    def featureImportances(self) -> DenseVector:
        return DenseVector(self.shape["importances"])

    @property
    def toDebugString(self) -> str:
        """The shared splits and, as the trees can be too many to print, the number and a checksum of each region's nodes."""
        nodes = self.trees.groupBy("region").agg(F.sum(F.size("feature")).alias("nodes"), F.sum(
            F.xxhash64("tree", "feature", "cut", "below", "value").cast("decimal(38,0)")).alias("sum")).orderBy("region").collect()
        return "\n".join([f"RegionForestModel with {self.getNumTrees} trees", str(self.shape["splits"]),
                          *[f"region {r.region}: {r.nodes} nodes, {r['sum']}" for r in nodes]])

    def _transform(self, dataset: DataFrame) -> DataFrame:
        cells = Cells(self.shape["cuts"])
        splits = {node: (feature, cut) for node, feature, cut in self.shape["splits"]}

        def price(asked: pd.DataFrame, trees: pd.DataFrame) -> pd.DataFrame:
            found = mean_price(cells.places(asked.cell.to_numpy()), trees) if len(asked) else []
            return pd.DataFrame({"_priced": asked.cell, "_price": found})

        marked = cells.mark(dataset, self.getFeaturesCol(), "_cell")
        asked = marked.select(F.col("_cell").alias("cell")).distinct().withColumn("region", region_of(cells, splits, F.col("cell")))
        priced = asked.groupBy("region").cogroup(self.trees.groupBy("region")).applyInPandas(price, "_priced long, _price double")
        return (marked.join(priced, F.col("_cell") == F.col("_priced"), "left")
                .withColumnRenamed("_price", self.getPredictionCol()).drop("_cell", "_priced"))

    def write(self) -> MLWriter:
        return _Writer(self)

    @classmethod
    def read(cls) -> MLReader:
        return _Reader()


class _Writer(MLWriter):
    def __init__(self, model: RegionForestModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession, extraMetadata={"shape": self.model.shape})
        self.model.trees.write.parquet(f"{path}/trees")


class _Reader(MLReader):
    def load(self, path: str) -> RegionForestModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        return RegionForestModel(metadata["shape"], self.sparkSession.read.parquet(f"{path}/trees"))


def fit_regions(rows: DataFrame, sample: DataFrame, trees: int, depth: int, least: int, tries: int, bins: int, most: int,
                parts: int, seed: int) -> RegionForestModel:
    """Fit ``trees`` trees to all ``rows`` (features, label), with at most ``most`` cells in a region where cells differ.

    ``sample`` only says where features are cut. A region's trees are grown in ``parts`` tasks, each with up to ``bins`` ranges of
    a feature. The result does not depend on the order or the files of the rows.
    """
    spark: SparkSession = rows.sparkSession
    folder = fresh_work_path(spark, "forests")
    values = np.array([r[0] for r in sample.select(vector_to_array("features")).collect()])
    cells = Cells([cuts_between(column, bins * parts) for column in values.T])
    # A bootstrap sample draws n equal rows as often as a Poisson variable of mean n says.
    cells.mark(rows, "features", "cell").groupBy("cell", "label").agg(F.count("*").alias("rows")).write.parquet(f"{folder}/cells")
    labelled = spark.read.parquet(f"{folder}/cells")
    labelled.groupBy("cell").agg(F.sum("rows").alias("rows"), F.sum(F.col("label") * F.col("rows")).alias("total")).write.parquet(f"{folder}/counted")
    splits, shared = shared_splits(spark.read.parquet(f"{folder}/counted"), cells, most, tries, seed)

    def grow_trees(key: tuple, here: pd.DataFrame) -> pd.DataFrame:
        region, part = map(int, key)
        here = here.sort_values(["cell", "label"])
        own = [own_cuts(len(cuts), bins, part) for cuts in cells.cuts]
        ranges = np.stack([np.searchsorted(at, place) for at, place in zip(own, cells.places(here.cell.to_numpy()))])
        _, first, of = np.unique(sum(place << (cells.bits * i) for i, place in enumerate(ranges)), return_index=True, return_inverse=True)
        places, labels, times = ranges[:, first], here.label.to_numpy(), here.rows.to_numpy()
        grown = []
        for tree in range(part, trees, parts):
            draws = np.random.default_rng([seed, region, tree])
            drawn = draws.poisson(times)
            # The shared splits promise each tree a price here, even if its sample has too few rows of the region.
            drawn = drawn if drawn.sum() >= least else times
            inside = np.bincount(of, drawn, len(first))
            total, some = np.bincount(of, drawn * labels, len(first)), inside > 0
            feature, cut, below, value, gains = grow(places[:, some], inside[some], total[some], depth - region.bit_length() + 1, least, tries, draws)
            for i, at in enumerate(own):
                cut[feature == i] = at[cut[feature == i]]
            grown.append((region, tree, feature, cut, below, np.clip(value, labels.min(), labels.max()), gains))
        return pd.DataFrame(grown, columns=["region", "tree", "feature", "cut", "below", "value", "gains"])

    groups = 2 * parts * (len(splits) + 1)
    (labelled.withColumn("region", region_of(cells, splits, F.col("cell"))).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
     .repartition(groups, "region", "part").groupBy("region", "part").applyInPandas(grow_trees, TREES).write.parquet(f"{folder}/trees"))
    grown = spark.read.parquet(f"{folder}/trees")
    sums = grown.select(F.posexplode("gains").alias("feature", "gain")).groupBy("feature").agg(F.sum("gain").alias("gain")).collect()
    gains = trees * shared
    for r in sums:
        gains[r.feature] += r.gain
    shape = {"cuts": cells.cuts, "splits": [[node, *split] for node, split in splits.items()], "trees": trees,
             "importances": (gains / (gains.sum() or 1)).tolist()}
    return RegionForestModel(shape, grown.drop("gains"))
