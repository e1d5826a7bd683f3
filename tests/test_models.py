"""Laws of the fitted models, least squares against numpy, and batch scoring."""

from __future__ import annotations

import math
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F
from pricelens.operators.forest import fit_in_parts, load_forest
from pricelens.operators.requests import validate_requests
from pricelens.plans.forecasts import fit_forecasts
from pricelens.plans.model_jobs import feature_importance
from pricelens.plans.models import (
    FEATURES, PRICE_DERIVED, ModelParams, fit_forest, fit_tree, fitted_models, forest_rows, held_out_count, in_fixed_order,
    train_test_split,
)
from pricelens.plans.scoring import score_requests
from pricelens.sources.tables import read_table


def test_split_is_exact_and_repeatable(spark):
    df = spark.range(11).select(F.concat(F.lit("k"), F.col("id").cast("string")).alias("listing_id"))
    a = {r.listing_id: r.split for r in train_test_split(df.repartition(3)).collect()}
    b = {r.listing_id: r.split for r in train_test_split(df.coalesce(1)).collect()}
    assert a == b
    assert sum(v == "test" for v in a.values()) == 3 == held_out_count(11)


def test_fitted_models_obey_their_laws(spark, small_dir):
    models = fitted_models(spark, small_dir)
    feats = models.features.toPandas()
    preds = models.predictions.toPandas()
    n = len(feats)
    assert (feats.split == "test").sum() == math.ceil(0.2 * n)
    assert len(preds) == 3 * n

    train = feats[feats.split == "train"]
    lo, hi = train.label.min(), train.label.max()
    for model in ("decision_tree", "random_forest"):
        p = preds[preds.model == model].prediction
        assert p.between(lo - 1e-9, hi + 1e-9).all()
    tree = preds[preds.model == "decision_tree"]
    assert tree.prediction.nunique() <= 4096

    importances = np.array(models.forest.importances())
    assert len(importances) == len(FEATURES) and math.isclose(importances.sum(), 1.0) and (importances >= 0).all()

    # Least squares with an intercept, solved independently with numpy on the training rows.
    x = train[FEATURES].to_numpy()
    design = np.column_stack([np.ones(len(x)), x])
    coef, *_ = np.linalg.lstsq(design, train.label.to_numpy(), rcond=None)
    linear = preds[preds.model == "linear_regression"][["listing_id", "split", "label", "prediction"]]
    merged = linear.merge(feats, on=["listing_id", "split", "label"])
    expected = np.column_stack([np.ones(len(merged)), merged[FEATURES].to_numpy()]) @ coef
    assert np.allclose(merged.prediction.to_numpy(), expected, rtol=1e-6, atol=1e-5)
    residuals = merged[merged.split == "train"].label - merged[merged.split == "train"].prediction
    assert abs(residuals.sum()) < 1e-6 * max(1.0, train.label.abs().sum())


def test_scoring_prices_valid_and_rejects_invalid(spark, small_dir):
    models = fitted_models(spark, small_dir)
    requests = read_table(spark, small_dir, "price_requests")
    scored = score_requests(validate_requests(requests), models).toPandas()
    assert len(scored) == requests.count()
    valid = scored[scored.reject_reason.isna()]
    rejected = scored[scored.reject_reason.notna()]
    for c in ("pred_linear", "pred_tree", "pred_forest", "formula_price"):
        assert valid[c].notna().all() and (valid[c] >= 0).all()
        assert rejected[c].isna().all()
    assert valid.category.notna().all() and rejected.category.isna().all()


def test_trees_do_not_depend_on_how_files_are_split(spark, scratch):
    rows = spark.range(3000).select(F.concat(F.lit("f:"), "id").alias("listing_id"), F.lit("train").alias("split"),
                                    *[(F.pmod(F.xxhash64("id", F.lit(i)), F.lit(1000)) / 10).alias(c) for i, c in enumerate(FEATURES)])
    rows = rows.withColumn("label", F.col(FEATURES[0]) * 2 + F.col(FEATURES[1]))
    params = ModelParams(forest_trees=5, forest_depth=8, forest_fit_rows=2000)
    found = []
    for files in (1, 7):
        rows.repartition(files).write.parquet(f"{scratch}/{files}")
        saved = spark.read.parquet(f"{scratch}/{files}")
        assert 1700 < forest_rows(saved, params).count() < 2300
        fitted = [fit_tree(saved, params), *fit_forest(saved, params).parts]
        found.append([model.toDebugString.split("\n", 1)[1] for model in fitted])
    assert found[0] == found[1]


def test_leakage_free_models_see_no_price_derived_feature(spark):
    rows = spark.range(400).select(F.concat(F.lit("f:"), "id").alias("listing_id"), F.when(F.col("id") % 5 == 0, "test").otherwise("train").alias("split"),
                                   (F.col("id") % 7).cast("double").alias("label"),
                                   *[(F.lit(1.0) if c not in PRICE_DERIVED else (F.col("id") % 7).cast("double")).alias(c) for c in FEATURES])
    found = fit_forecasts(rows, ModelParams(forest_trees=3, forest_depth=4)).predict(rows).toPandas()
    # The other features are constant, so each model can only say one thing.
    assert (found.groupby("model").prediction.agg(lambda p: p.max() - p.min()) < 1e-9).all() and len(found) == 1200


def test_more_rows_are_fitted_in_more_partitions(spark):
    rows = spark.range(1000).select(F.col("id").cast("string").alias("listing_id"))
    parts = [in_fixed_order(rows, ModelParams(fit_partition_rows=n)).rdd.getNumPartitions() for n in (10_000, 100, 20)]
    assert parts == [8, 10, 50]


def test_forest_is_the_mean_of_its_trees(spark):
    rows = spark.range(500).select((F.col("id") % 10).cast("double").alias("a"),
                                   (F.col("id") % 3).cast("double").alias("b"), (F.col("id") % 10 * 5 + F.col("id") % 3).cast("double").alias("label"))
    data = VectorAssembler(inputCols=["a", "b"], outputCol="x").transform(rows).coalesce(1)
    learner = RandomForestRegressor(featuresCol="x", numTrees=7, maxDepth=4, seed=3)
    forest = fit_in_parts(data, learner, 3)
    trees = [tree for part in forest.parts for tree in part.trees]
    assert [part.getNumTrees for part in forest.parts] == [3, 2, 2] and len({tree.toDebugString.split("\n", 1)[1] for tree in trees}) > 3
    for row in forest.transform(data, "x", "p").limit(20).collect():
        assert row.p == pytest.approx(sum(tree.predict(row.x) for tree in trees) / 7)
    assert sum(forest.importances()) == pytest.approx(1)


def test_importances_carry_the_names_of_their_features(spark):
    # Only the third feature says anything about the label, the fifth a little.
    values = [(F.pmod(F.xxhash64("id", F.lit(i)), F.lit(1000)) / 10).alias(c) for i, c in enumerate(FEATURES)]
    rows = spark.range(2000).select(F.col("id").cast("string").alias("listing_id"), *values)
    rows = rows.withColumn("label", F.col(FEATURES[2]) * 10 + F.col(FEATURES[4]))
    forest = fit_forest(rows, ModelParams(forest_trees=6, forest_depth=6, forest_parts=2))
    found = feature_importance(spark, SimpleNamespace(forest=forest)).orderBy("position").collect()
    assert [r.position for r in found] == list(range(1, 8)) and [r.importance for r in found] == sorted(r.importance for r in found)
    assert [r.feature for r in found][-2:] == [FEATURES[4], FEATURES[2]]


def test_large_forest_learns_from_every_row(spark, scratch):
    # Four of 900 groups of rows have a high label; a share of the rows would miss most of them.
    group = [F.col("id") % 30, F.floor(F.col("id") / 30) % 30]
    rows = spark.range(12_000).select(F.col("id").cast("string").alias("listing_id"), *[F.lit(1.0).alias(c) for c in FEATURES[2:]],
                                      *[number.cast("double").alias(c) for number, c in zip(group, FEATURES)])
    rows = rows.withColumn("label", F.when((F.col(FEATURES[0]) % 7 == 3) & (F.col(FEATURES[1]) == 11), 1000.0).otherwise(F.col(FEATURES[0])))
    forest = fit_forest(rows, ModelParams(forest_trees=20, forest_fit_rows=300, forest_parts=3, forest_features="7"))
    forest.save(f"{scratch}/forest")
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="x").transform(rows)
    found, loaded = (f.transform(vectors, "x", "p").toPandas().sort_values("listing_id") for f in (forest, load_forest(f"{scratch}/forest", 3)))
    assert len(found) == 12_000 and ((found.p > 500) == (found.label == 1000)).all()
    assert found.p.between(0, 1000).all() and (found.groupby(FEATURES[:2]).p.nunique() == 1).all()
    assert (found.p.to_numpy() == loaded.p.to_numpy()).all()
    assert sum(forest.importances()) == pytest.approx(1) and max(forest.importances()[2:]) == 0
    # The trees stay a table: a row for each of them in each region.
    regions = len(forest.parts[0].shape["splits"]) + 1
    assert regions >= 3 and forest.parts[0].trees.count() == 20 * regions
