"""Held-out quality of the learned models."""

from __future__ import annotations

import os

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from echoscope.operators import learning
from echoscope.sources.graph import read_graph


def _auc(scores, labels):
    pos = np.array([s for s, y in zip(scores, labels) if y])
    neg = np.array([s for s, y in zip(scores, labels) if not y])
    wins = sum(np.sum(p > neg) + 0.5 * np.sum(p == neg) for p in pos)
    return wins / (len(pos) * len(neg))


def test_blacklist_model_ranks_held_out_accounts(spark, data_root, scratch):
    accounts = read_graph(spark, os.path.join(data_root, "sf0.1")).accounts
    model = learning.fit_blacklist_model(accounts)
    model.write().overwrite().save(f"{scratch}/model")
    scores = learning.blacklist_scores(PipelineModel.load(f"{scratch}/model"), accounts)
    held_out = accounts.where(learning.is_holdout())
    assert scores.count() == held_out.count()
    labelled = scores.join(held_out.where(F.col("is_blacklisted").isNotNull()), "account_id").collect()
    assert all(0.0 <= r.score <= 1.0 for r in labelled)
    assert _auc([r.score for r in labelled], [r.is_blacklisted for r in labelled]) >= 0.68


def test_forecast_beats_the_early_count(spark, data_root):
    g = read_graph(spark, os.path.join(data_root, "sf0.1"), with_captures=True)
    frame = learning.forecast_frame(g.posts, g.accounts, g.post_counters)
    model = learning.fit_forecast_model(frame)
    held = learning.retweet_forecasts(model, frame).where("is_holdout AND final_age >= 24").toPandas()
    model_error = np.mean(np.abs(np.log1p(held.forecast_retweets) - np.log1p(held.final_retweets)))
    naive_error = np.mean(np.abs(np.log1p(held.early_retweets) - np.log1p(held.final_retweets)))
    assert len(held) > 100 and model_error < naive_error
