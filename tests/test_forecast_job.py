"""The forecast job with all four models, and the laws of their shared backtest."""

import os

import pytest
from pyspark.sql import functions as F

from replenix.plans import batch


@pytest.fixture(scope="module")
def scores(spark, data_dir):
    return batch.forecast_backtest_all_models(spark, os.path.join(data_dir, "sf0.001")).persist()


def test_backtest_laws(scores):
    rows = scores.collect()
    assert {r["model"] for r in rows} == set(batch.MODELS) and len({(r["sku_id"], r["model"]) for r in rows}) == len(rows)
    for r in rows:
        assert r["n_test"] >= 2 and r["status"] in ("ok", "failed")
        if r["status"] == "failed":
            assert r["mape"] is None and r["rmse"] is None
            continue
        assert abs(r["bias"]) <= r["mae"] + 1e-9 and r["mae"] <= r["rmse"] + 1e-9
        assert r["mape"] is None or r["accuracy"] == pytest.approx(100 - r["mape"])


def test_ensemble_scores_follow_from_its_members(spark, data_dir, scores):
    from replenix.plans import jobs
    weights = jobs.prior_weights(spark, os.path.join(data_dir, "sf0.001"))
    members = scores.where("status = 'ok'").join(weights, ["sku_id", "model"])
    mean = lambda c: (F.sum(F.col("weight") * F.col(c)) / F.sum("weight")).alias(f"m_{c}")
    both = scores.where("model = 'ensemble'").join(members.groupBy("sku_id").agg(mean("bias"), mean("mae"), mean("rmse")), "sku_id").collect()
    assert both
    for r in both:
        assert r["bias"] == pytest.approx(r["m_bias"]) and r["mae"] <= r["m_mae"] + 1e-9 and r["rmse"] <= r["m_rmse"] + 1e-9


def test_tsb_scores_equal_its_own_backtest(spark, data_dir, scores):
    from replenix.plans import jobs
    own = {r["sku_id"]: r for r in jobs.holdout_backtest(spark, os.path.join(data_dir, "sf0.001")).collect()}
    shared = {r["sku_id"]: r for r in scores.where("model = 'tsb'").collect()}
    assert set(own) == set(shared)
    for sku, r in own.items():
        for c in ("n_train", "n_test", "mape", "rmse", "mae", "bias"):
            assert shared[sku][c] == (None if r[c] is None else pytest.approx(r[c])), (sku, c)


def test_forecasts_of_all_models_with_scores(spark, data_dir, scores):
    found = batch.forecast_demand(spark, os.path.join(data_dir, "sf0.001"), horizon=5).collect()
    by_model = {m: [r for r in found if r["model"] == m] for m in batch.MODELS}
    known = {(r["sku_id"], r["model"]): r["rmse"] for r in scores.collect()}
    for model, rows in by_model.items():
        assert rows and len(rows) % 5 == 0
        assert all(0 <= r["yhat_lower"] <= r["yhat"] <= r["yhat_upper"] for r in rows), model
        assert any(r["rmse"] is not None and r["rmse"] == pytest.approx(known[r["sku_id"], model]) for r in rows), model
