"""Test random forests trained on sparse blocks."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import RandomForestRegressor

from clickloom.models import split_search
from clickloom.models.learners import Forest

# Click rate for each combination of values of two common features and one rare feature.
SHARES = {
    (-1, 0, 0): 0.1,
    (0, 1, 0): 0.3,
    (2, 2, 0): 0.5,
    (3, 3, 4): 0.9,
    (4, 4, -4): 0.7,
}


@pytest.mark.parametrize("collected_cells", [0, 10**6])
def test_forest_learns_click_rates_on_large_training_set(
    spark, out, monkeypatch, collected_cells
):
    monkeypatch.setattr(
        RandomForestRegressor, "fit", lambda *args: pytest.fail("a dense copy")
    )
    monkeypatch.setattr(split_search, "COLLECTED_CELLS", collected_cells)
    rows = [
        (int(i % 10 < 10 * click_rate), Vectors.dense(values))
        for values, click_rate in SHARES.items()
        for i in range(2000 if values[2] else 7000)
    ]
    train = spark.createDataFrame(rows, ["y", "features"])
    learner = Forest(depth=4, tree_count=10)
    learner.fit(train, "y").save(out.path)
    model = learner.load(out.path)
    scores = model.score(train, "p").select("features", "p").distinct().collect()
    assert {tuple(vector): score for vector, score in scores} == pytest.approx(
        SHARES, abs=0.02
    )
    tree_predictions = [tree.predict(rows[0][1]) for tree in model.trees.trees]
    assert len(set(tree_predictions)) == 10 and np.ptp(tree_predictions) < 0.05
