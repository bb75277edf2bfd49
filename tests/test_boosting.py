import re
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from morrow.models import pooled
from morrow.models.pooled import (
    summarise_label_clipping,
    fit_pooled,
    load_model,
    save_model,
    with_volatility,
)
from morrow.operators.features import build_features, get_feature_names
from morrow.settings import Lags, TreeSettings
from tests.support import INF, create_closes_df, random_walk, to_sorted_tuples, weekdays

STEP_SIZE = 10
NO_SAMPLING_SETTINGS = TreeSettings(
    trees=25, depth=3, learning_rate=0.2, row_sample=1, column_sample=1
)


@pytest.fixture(scope="module")
def news_driven(spark):
    """Return a panel in which the next day's price is a step function of the current day's sentiment."""
    rng = np.random.default_rng(3)
    sentiment = rng.uniform(-1, 1, 300)
    price = np.append(100, 100 + STEP_SIZE * (sentiment[:-1] > 0.2)) + rng.normal(
        0, 0.1, 300
    )
    columns = {
        "ticker": "A",
        "trade_date": weekdays("2023-01-02", 300),
        "price": price,
        "sentiment": sentiment,
    }
    return spark.createDataFrame(pa.Table.from_pandas(pd.DataFrame(columns)))


@pytest.mark.parametrize(
    "fields", [{"trees": 0}, {"depth": 0}, {"row_sample": 0}, {"l1_penalty": -1}]
)
def test_rejects_invalid_tree_settings(fields):
    with pytest.raises(ValueError, match="must"):
        TreeSettings(**fields)


def test_pooled_model_generalises_across_price_levels_and_round_trips(news_driven, out):
    features_df = build_features(news_driven, Lags(1, 1)).dropna()
    feature_names = get_feature_names(features_df)
    train_df = with_volatility(features_df).where("t < 250")
    model = fit_pooled(
        train_df,
        feature_names,
        TreeSettings(trees=4, learning_rate=0.4, column_sample=1),
    )
    save_model(model, out)
    scaled_df = news_driven.withColumn("price", news_driven.price * 40)
    holdout_df = (
        with_volatility(build_features(scaled_df, Lags(1, 1)))
        .dropna()
        .where("t >= 250")
    )
    original, reloaded = (
        to_sorted_tuples(m.transform(holdout_df), "t", "prediction", "target")
        for m in (model, load_model(out))
    )
    assert original == reloaded
    assert (
        np.median([abs(prediction / target - 1) for _, prediction, target in original])
        < 0.005
    )


@pytest.fixture(scope="module")
def wrong_units(spark):
    """Return features and feature names for a clean ticker and one with occasional closes quoted in cents."""
    unit_multipliers = np.where(np.random.default_rng(0).random(400) < 0.03, 100, 1)
    features_df = build_features(
        create_closes_df(
            spark,
            clean=random_walk(1, 400),
            dirty=random_walk(2, 400) * unit_multipliers,
        )
    ).dropna()
    return with_volatility(features_df), get_feature_names(features_df)


def test_pooled_model_is_robust_to_unit_errors_in_one_ticker(wrong_units):
    features_df, feature_names = wrong_units
    model = fit_pooled(
        features_df.where("t < 300"), feature_names, TreeSettings(trees=3)
    )
    errors_df = model.transform(
        features_df.where("t >= 300 AND ticker = 'clean'")
    ).selectExpr(
        "median(abs(prediction / target - 1)) AS model",
        "median(abs(price / target - 1)) AS naive",
    )
    assert errors_df.where("model < 1.5 * naive").count() == 1


@pytest.mark.parametrize(("largest_move", "clips"), [(10, True), (INF, False)])
def test_pooled_label_clipping_is_reported_and_can_be_disabled(
    wrong_units, largest_move, clips
):
    features_df, feature_names = wrong_units
    scored = fit_pooled(
        features_df, feature_names, TreeSettings(trees=1), largest_move
    ).transform(features_df)
    scored = (
        scored.select("ticker", "price", "target", "volatility", "predicted_move")
        .toArrow()
        .to_pandas()
    )
    exceeds_limit = (
        np.abs(np.log(scored.target / scored.price)) > largest_move * scored.volatility
    )
    assert (scored.predicted_move.abs().max() <= 10) == exceeds_limit.any() == clips
    clipped_counts = to_sorted_tuples(
        summarise_label_clipping(features_df, largest_move), "ticker", "clipped"
    )
    assert clipped_counts == [("clean", 0), ("dirty", exceeds_limit.sum())]


def test_pooled_model_requires_at_least_one_training_row(news_driven):
    features_df = build_features(news_driven, Lags(1, 1))
    feature_names = get_feature_names(features_df)
    single_row_df = with_volatility(features_df).where("t = 5")
    assert fit_pooled(single_row_df.limit(0), feature_names) is None
    scored_df = fit_pooled(
        single_row_df, feature_names, TreeSettings(trees=8, row_sample=0.4)
    ).transform(single_row_df)
    assert scored_df.first().prediction == pytest.approx(
        scored_df.first().target, rel=0.15
    )


def test_pooled_model_is_independent_of_parallelism(spark, news_driven, monkeypatch):
    monkeypatch.setattr(pooled, "TRAINING_ROWS_PER_TASK", 50)
    features_df = build_features(news_driven, Lags((2, 5), 1)).dropna()
    predictions = []
    train_df = with_volatility(features_df)
    for num_cores in (2, 4):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", num_cores)
        model = fit_pooled(
            train_df.repartition(num_cores),
            get_feature_names(features_df),
            TreeSettings(trees=3),
        )
        predictions.append(
            to_sorted_tuples(model.transform(train_df), "t", "prediction")
        )
    assert predictions[0] == predictions[1]
