"""Three classifiers on unseen files: folds, agreement with the project's own model, and the exact logistic solution."""

from __future__ import annotations

import json
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest

from postmood.operators.classifier import hashed_lines, load_model
from postmood.plans import training
from postmood.plans.common import training_lines
from postmood.plans.comparison import PENALTY, classifier_comparison


def test_comparison(spark, small_dir, tmp_path):
    rows = classifier_comparison(spark, small_dir, str(tmp_path)).collect()
    mine = defaultdict(dict)
    for r in rows:
        mine[r.classifier][r.path, r.line_no] = r
    own = {(r.path, r.line_no): (r.fold, r.prediction) for r in training.cross_validated_predictions(spark, small_dir).collect()}
    assert {k: (r.fold, r.prediction) for k, r in mine["nb"].items()} == own
    assert all(set(found) == set(own) for found in mine.values()) and len(rows) == 3 * len(own)

    report = [json.loads(x) for p in Path(tmp_path, "accuracy").glob("*.json") for x in p.read_text().splitlines()]
    overall = {x["classifier"]: x["accuracy"] for x in report if "fold" not in x}
    for name, found in mine.items():
        assert overall[name] == pytest.approx(np.mean([r.label == r.prediction for r in found.values()]))
    assert len(load_model(f"{tmp_path}/best-model").stages) == (4 if max(overall, key=lambda n: (overall[n], n)) == "nb_tfidf" else 3)

    # The first fold's logistic model again, by plain gradient steps on the buckets that occur.
    lines = hashed_lines(training_lines(spark, small_dir)).collect()
    buckets = {b: k for k, b in enumerate(sorted({b for r in lines for b in r.buckets}))}
    x = np.zeros((len(lines), len(buckets) + 1))
    x[:, -1] = 1
    for k, r in enumerate(lines):
        x[k, [buckets[b] for b in r.buckets]] = r.counts
    train = np.array([own[r.path, r.line_no][0] != 0 for r in lines])
    y, w = np.array([r.label for r in lines]), np.zeros(x.shape[1])
    keep = np.append(np.full(len(buckets), 2 * PENALTY), 0)
    for _ in range(30):  # Newton's method
        p = 1 / (1 + np.exp(-x[train] @ w))
        slope = x[train].T @ (p - y[train]) / train.sum() + keep * w
        curve = (x[train].T * (p * (1 - p))) @ x[train] / train.sum() + np.diag(keep)
        w -= np.linalg.solve(curve, slope)
    for k in np.flatnonzero(~train):
        assert mine["logistic"][lines[k].path, lines[k].line_no].p_1 == pytest.approx(1 / (1 + np.exp(-x[k] @ w)), abs=0.01)
