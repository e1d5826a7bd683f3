"""Price models: features, split, scaling, the three regressors and their predictions.

The label is the selling price. The seven features follow the study, leakage
included: the discount and the price-to-discount ratio are computed from the
selling price itself, so the models can nearly recover it and their R-squared
says little about forecasting skill.

Fitting is the expensive step, so a fitted set (three models, the category
codes, the scaling statistics and the predictions for every clean listing) is
saved below the shared folder under a fingerprint of the input tables and
parameters, and reused by every job that needs it.
"""

from __future__ import annotations

import math
import uuid
from dataclasses import asdict, dataclass, field

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import (
    DecisionTreeRegressionModel, DecisionTreeRegressor, LinearRegression, LinearRegressionModel, RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.functions.draws import uniform_unit
from pricelens.operators.forest import Forest, fit_in_parts, load_forest
from pricelens.operators.ordering import cut_by_uniform_draw
from pricelens.operators.region_forest import fit_regions
from pricelens.plans.preparation import CLEAN_TABLE_FORMAT, clean_listings
from pricelens.plans.storage import inputs_fingerprint, path_exists, publish, touch, write_table
from pricelens.session import work_path
from pricelens.sources.tables import CATEGORY_RULES, CONDITION_RATINGS, LISTING_PRICES, table_path

FEATURES = ["actual_price", "discount_percentage", "rating", "rating_count", "category_encoded",
            "log_actual_price", "price_disc_ratio"]
# Features computed from the selling price.
PRICE_DERIVED = ["discount_percentage", "price_disc_ratio"]
LABEL = "discounted_price"
MODEL_NAMES = ["linear_regression", "decision_tree", "random_forest"]
SPLIT_SEED = 42
SPLIT_SALT = "split"
TEST_FRACTION = 0.2
# Changes whenever what a fitted set holds, or how it is computed, changes.
FITTED_SET_FORMAT = 6


@dataclass(frozen=True)
class ModelParams:
    """Learner settings. Depth 30 is MLlib's limit and stands in for unlimited depth.

    All models learn from all training rows. A forest with two rows per leaf grows with its rows: up to
    ``forest_fit_rows`` of them fit one task, which grows whole trees; more are divided into regions. Its trees are
    fitted in ``forest_parts`` at a time. MLlib's trees depend on how rows are split over partitions and on
    the memory for split statistics, so both follow from the rows and settings here, not from the machine.
    """

    tree_depth: int = 12
    tree_min_leaf: int = 2
    forest_trees: int = 100
    forest_depth: int = 30
    forest_min_leaf: int = 2
    forest_features: str = "5"
    forest_fit_rows: int = 50_000
    tree_bins: int = 256
    forest_bins: int = 32
    forest_parts: int = 10
    fit_partitions: int = 8
    fit_partition_rows: int = 250_000
    split_memory_mb: int = 64
    seed: int = 42
    test_fraction: float = TEST_FRACTION
    split_seed: int = SPLIT_SEED


# ---------------------------------------------------------------------------
# Categories, features and split
# ---------------------------------------------------------------------------

def category_codes(clean: DataFrame) -> DataFrame:
    """(category_clean, category_encoded): 0-based position among the sorted distinct labels.

    There are at most as many labels as keyword rules plus the default label,
    so this is a tiny aggregated table.
    """
    labels = clean.select("category_clean").distinct()
    code = F.row_number().over(Window.orderBy("category_clean")) - F.lit(1)
    return labels.withColumn("category_encoded", code.cast("bigint"))


def encode_categories(clean: DataFrame, codes: DataFrame) -> DataFrame:
    """Add category_encoded to each clean listing (codes are fitted on all clean rows)."""
    return clean.join(F.broadcast(codes), on="category_clean", how="left")


def assemble_price_features(clean: DataFrame, codes: DataFrame) -> DataFrame:
    """listing_id, label and the seven features as doubles, in model order."""
    encoded = encode_categories(clean, codes)
    return encoded.select("listing_id", F.col(LABEL).alias("label"),
                          *[F.col(f).cast("double").alias(f) for f in FEATURES])


def split_draw(key: str = "listing_id", seed: int = SPLIT_SEED) -> F.Column:
    return uniform_unit(key, seed, SPLIT_SALT)


def held_out_count(n: int, fraction: float = TEST_FRACTION) -> int:
    """The held-out row count: ceil(fraction * n)."""
    return int(math.ceil(fraction * n))


def train_test_split(df: DataFrame, fraction: float = TEST_FRACTION, seed: int = SPLIT_SEED,
                     key: str = "listing_id") -> DataFrame:
    """Add ``split``: exactly ceil(fraction * n) rows are 'test', the rest 'train'.

    Rows are ordered by a repeatable uniform draw of their key (ties by key),
    and the first ceil(fraction * n) are held out. The cut is found from a
    histogram of the draws, so no task sorts the whole table.
    """
    drawn = df.withColumn("_draw", split_draw(key, seed))
    n = drawn.count()
    cut = cut_by_uniform_draw(drawn, "_draw", key, held_out_count(n, fraction))
    if cut is None:
        is_test = F.lit(False)
    else:
        draw_cut, key_cut = cut
        is_test = (F.col("_draw") < F.lit(draw_cut)) | (
            (F.col("_draw") == F.lit(draw_cut)) & (F.col(key) <= F.lit(key_cut)))
    return drawn.withColumn("split", F.when(is_test, "test").otherwise("train")).drop("_draw")


# ---------------------------------------------------------------------------
# Standardization
# ---------------------------------------------------------------------------

def scaling_stats(features: DataFrame, cols: list[str] = FEATURES) -> dict[str, tuple[float, float]]:
    """Train-split mean and population deviation per feature (deviation 1 for a constant)."""
    train = features.where(F.col("split") == "train")
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    row = train.agg(*aggs).first()
    stats = {}
    for c in cols:
        mean, sd = row[f"m_{c}"], row[f"s_{c}"]
        stats[c] = (float(mean or 0.0), float(sd) if sd else 1.0)
    return stats


def with_standardized(features: DataFrame, stats: dict[str, tuple[float, float]]) -> DataFrame:
    """Add z_<feature> = (x - mean) / sd with the training statistics, keeping the features."""
    return features.withColumns({f"z_{c}": (F.col(c) - F.lit(m)) / F.lit(s) for c, (m, s) in stats.items()})


def standardize(features: DataFrame, stats: dict[str, tuple[float, float]]) -> DataFrame:
    """Replace each feature by z_<feature> = (x - mean) / sd with the training statistics."""
    return with_standardized(features, stats).drop(*stats)


# ---------------------------------------------------------------------------
# Fitting and the fitted set
# ---------------------------------------------------------------------------

@dataclass
class FittedModels:
    """Everything scoring needs, plus the predictions of every clean listing."""
    linear: LinearRegressionModel
    tree: DecisionTreeRegressionModel
    forest: Forest
    scaling: dict[str, tuple[float, float]]
    categories: DataFrame          # category, category_number, category_encoded
    predictions: DataFrame         # listing_id, model, split, label, prediction
    features: DataFrame            # listing_id, split, label, the seven features
    params: ModelParams = field(default_factory=ModelParams)


def feature_vector(df: DataFrame, cols: list[str], out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=cols, outputCol=out, handleInvalid="keep").transform(df)


def fit_linear(train: DataFrame, cols: list[str] = FEATURES) -> LinearRegressionModel:
    """Ordinary least squares with an intercept and no penalty, on standardized features."""
    data = feature_vector(train, [f"z_{c}" for c in cols])
    return LinearRegression(featuresCol="features", labelCol="label", solver="normal", regParam=0.0,
                            elasticNetParam=0.0, standardization=False, fitIntercept=True).fit(data)


def in_fixed_order(train: DataFrame, params: ModelParams) -> DataFrame:
    """The rows in the same partitions and order, however the files they come from are split.

    There are ``fit_partitions``, and more where these would hold over ``fit_partition_rows`` rows.
    """
    partitions = max(params.fit_partitions, math.ceil(train.count() / params.fit_partition_rows))
    return train.repartition(partitions, "listing_id").sortWithinPartitions("listing_id")


def forest_rows(train: DataFrame, params: ModelParams) -> DataFrame:
    """All training rows, or about ``forest_fit_rows`` of them if there are more; enough to see where features can be cut."""
    share = params.forest_fit_rows / max(1, train.count())
    return train if share >= 1 else train.where(uniform_unit("listing_id", params.seed, "forest") < share)


def fit_tree(train: DataFrame, params: ModelParams, cols: list[str] = FEATURES) -> DecisionTreeRegressionModel:
    """A squared-error regression tree on the unscaled features."""
    data = feature_vector(in_fixed_order(train, params), cols)
    return DecisionTreeRegressor(featuresCol="features", labelCol="label", maxDepth=params.tree_depth,
                                 minInstancesPerNode=params.tree_min_leaf, maxBins=params.tree_bins,
                                 seed=params.seed, impurity="variance",
                                 maxMemoryInMB=params.split_memory_mb).fit(data)


def fit_forest(train: DataFrame, params: ModelParams, cols: list[str] = FEATURES) -> Forest:
    """Mean of bootstrapped squared-error trees, trying a subset of the features per split."""
    if train.count() > params.forest_fit_rows:
        rows, sample = (feature_vector(some, cols).select("features", "label") for some in (train, forest_rows(train, params)))
        return Forest([fit_regions(rows, sample, params.forest_trees, params.forest_depth, params.forest_min_leaf, int(params.forest_features),
                                   params.forest_bins, params.forest_fit_rows, min(params.forest_parts, params.forest_trees), params.seed)])
    rows = train.repartition(1).sortWithinPartitions("listing_id")
    learner = RandomForestRegressor(featuresCol="features", labelCol="label", numTrees=params.forest_trees,
                                    maxDepth=params.forest_depth, minInstancesPerNode=params.forest_min_leaf,
                                    featureSubsetStrategy=params.forest_features, maxBins=params.forest_bins,
                                    bootstrap=True, subsamplingRate=1.0, seed=params.seed, impurity="variance",
                                    cacheNodeIds=True, checkpointInterval=10, maxMemoryInMB=params.split_memory_mb)
    return fit_in_parts(feature_vector(rows, cols).select("features", "label"), learner, params.forest_parts)


PREDICTION_EXTRAS = ["rating", "rating_count", "category_encoded"]


def predict_all(features: DataFrame, scaling, linear, tree, forest, cols: list[str] = FEATURES) -> DataFrame:
    """Long-form predictions (listing_id, model, split, label, prediction), unfloored.

    The three models score each row in one pass (each adds a column), then the
    columns are unpivoted. The rows also carry the synthetic draws and the
    category code, so reports need no join back to the features.
    """
    base = features.select("listing_id", "split", "label", *FEATURES)
    vectors = feature_vector(feature_vector(with_standardized(base, scaling), [f"z_{c}" for c in cols], "z_features"), cols)
    lin = linear.copy().setFeaturesCol("z_features").setPredictionCol("linear_regression")
    tree = tree.copy().setFeaturesCol("features").setPredictionCol("decision_tree")
    scored = forest.transform(tree.transform(lin.transform(vectors)), "features", "random_forest")
    wide = scored.select("listing_id", "split", "label", *PREDICTION_EXTRAS, *MODEL_NAMES)
    return wide.unpivot(["listing_id", "split", "label", *PREDICTION_EXTRAS], MODEL_NAMES, "model", "prediction") \
        .select("listing_id", "model", "split", "label", "prediction", *PREDICTION_EXTRAS)


def _fingerprint(spark: SparkSession, data_dir: str, params: ModelParams) -> str:
    """Identify the input tables (by their files) and the parameters of a fit."""
    paths = [table_path(data_dir, name) for name in (LISTING_PRICES, CATEGORY_RULES, CONDITION_RATINGS)]
    return inputs_fingerprint(spark, paths, {"params": asdict(params), "format": FITTED_SET_FORMAT,
                                             "clean": CLEAN_TABLE_FORMAT})


_IN_PROCESS: dict[tuple[str, str], FittedModels] = {}


def fit_models(spark: SparkSession, clean: DataFrame, folder: str, params: ModelParams) -> FittedModels:
    """Fit the three models on the training split of ``clean`` and save everything to ``folder``."""
    codes = category_codes(clean)
    codes = write_table(codes.withColumn("category_number", F.col("category_encoded") + 1)
                        .withColumnRenamed("category_clean", "category"), f"{folder}/categories")
    feature_rows = write_table(
        assemble_price_features(clean, codes.withColumnRenamed("category", "category_clean")
                                .select("category_clean", "category_encoded")), f"{folder}/feature_rows")
    # The split counts and ranks the rows more than once; it reads the written rows each time.
    split = train_test_split(feature_rows, params.test_fraction, params.split_seed)
    features = write_table(split, f"{folder}/features")
    scaling = scaling_stats(features)
    train = features.where(F.col("split") == "train")
    train = train.cache()
    try:
        linear = fit_linear(standardize(train, scaling))
        tree = fit_tree(train, params)
        forest = fit_forest(train, params)
    finally:
        train.unpersist()
    linear.write().overwrite().save(f"{folder}/linear")
    tree.write().overwrite().save(f"{folder}/tree")
    forest.save(f"{folder}/forest")
    spark.createDataFrame([(c, m, s) for c, (m, s) in scaling.items()],
                          "feature string, mean double, sd double").write.mode("overwrite").parquet(
        f"{folder}/scaling")
    predictions = write_table(predict_all(features, scaling, linear, tree, forest), f"{folder}/predictions")
    touch(spark, f"{folder}/_COMPLETE")
    return FittedModels(linear, tree, forest, scaling, codes, predictions, features, params)


def load_models(spark: SparkSession, folder: str, params: ModelParams) -> FittedModels:
    """Load a fitted set saved by ``fit_models``."""
    scaling = {r.feature: (r.mean, r.sd) for r in spark.read.parquet(f"{folder}/scaling").collect()}
    scaling = {c: scaling[c] for c in FEATURES}
    return FittedModels(
        LinearRegressionModel.load(f"{folder}/linear"), DecisionTreeRegressionModel.load(f"{folder}/tree"),
        load_forest(f"{folder}/forest", min(params.forest_parts, params.forest_trees)), scaling,
        spark.read.parquet(f"{folder}/categories"), spark.read.parquet(f"{folder}/predictions"),
        spark.read.parquet(f"{folder}/features"), params)


def model_folder(spark: SparkSession, data_dir: str, params: ModelParams) -> str:
    return work_path(spark, "models", _fingerprint(spark, data_dir, params))


def fitted_models(spark: SparkSession, data_dir: str, params: ModelParams | None = None) -> FittedModels:
    """The fitted set for the tables of ``data_dir``: reused when saved before, else fitted and saved."""
    params = params or ModelParams()
    folder = model_folder(spark, data_dir, params)
    key = (folder, spark.sparkContext.applicationId)
    if key in _IN_PROCESS:
        return _IN_PROCESS[key]
    if path_exists(spark, f"{folder}/_COMPLETE"):
        models = load_models(spark, folder, params)
    else:
        # Fit into a private folder and publish it whole; when a concurrent fit of the same
        # inputs publishes first, its set is read instead.
        staging = f"{folder}.staging-{uuid.uuid4().hex[:12]}"
        fitted = fit_models(spark, clean_listings(spark, data_dir), staging, params)
        if publish(spark, staging, folder):
            models = FittedModels(fitted.linear, fitted.tree, fitted.forest, fitted.scaling,
                                  spark.read.parquet(f"{folder}/categories"),
                                  spark.read.parquet(f"{folder}/predictions"),
                                  spark.read.parquet(f"{folder}/features"), params)
        else:
            models = load_models(spark, folder, params)
    _IN_PROCESS[key] = models
    return models
