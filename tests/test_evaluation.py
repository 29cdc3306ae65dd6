"""Metrics, splits, weights and score completion against SQL and their stated properties."""

import pytest
from riskweave.plans import evaluation
from tests.conftest import check_against_sql, data_dir

CASES = [
    ("roc_curve", ["rank"]),
    ("weighted_tpr", ["model"]),
    ("model_auc", ["model"]),
    ("fold_log_loss", ["model", "fold"]),
    ("score_agreement", ["model"]),
    ("average_model_scores", ["UID"]),
    ("class_weights", ["Tag"]),
    ("holdout_split", ["UID"]),
    ("complete_scores", ["UID"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,keys", CASES)
def test_matches_sql(spark, name, keys, scale):
    check_against_sql(spark, getattr(evaluation, name),
                      getattr(evaluation, name.upper() + "_SQL"), scale, keys)


def test_random_holdout_is_stable_and_near_fraction(spark):
    folder = data_dir("sf0.1")
    a = evaluation.random_holdout_split(spark, folder).toPandas().sort_values("UID")
    b = evaluation.random_holdout_split(spark.createDataFrame([], "x int").sparkSession,
                                        folder).toPandas().sort_values("UID")
    assert a["UID"].is_unique and len(a) >= 1000
    assert list(a["is_valid"]) == list(b["is_valid"])
    assert abs(a["is_valid"].mean() - 0.2) < 0.03


def test_stratified_folds_are_balanced_per_class(spark):
    folds = evaluation.stratified_folds(spark, data_dir("sf0.01")).toPandas()
    assert folds["UID"].is_unique
    sizes = folds.groupby(["Tag", "fold"]).size().unstack()
    assert set(folds["fold"]) == set(range(5))
    assert ((sizes.max(axis=1) - sizes.min(axis=1)) <= 1).all()
