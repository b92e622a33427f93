"""Calibrated probabilities and feature drift against plain Python."""

from __future__ import annotations

import math

import pytest

from loanlens import presets
from loanlens.plans.campaigns import calibrate, calibrated_oot_scores
from loanlens.plans.drift import batch_drift, stability_index


def _rising_means(points):
    """Pool neighbours that fall: (score, label) rows to {score: fitted rate}."""
    blocks = []
    for s in sorted({s for s, _ in points}):
        labels = [y for t, y in points if t == s]
        blocks.append([sum(labels), len(labels), [s]])
        while len(blocks) > 1 and blocks[-2][0] / blocks[-2][1] >= blocks[-1][0] / blocks[-1][1]:
            total, n, scores = blocks.pop()
            blocks[-1] = [blocks[-1][0] + total, blocks[-1][1] + n, blocks[-1][2] + scores]
    return {s: total / n for total, n, scores in blocks for s in scores}


def test_calibration_is_the_best_rising_fit(spark):
    points = [((k * 7 % 40) / 40, int((k * k + k // 9) % 5 < 1 + k % 40 / 20)) for k in range(160)]
    judged = spark.createDataFrame(points, "score double, Response int")
    expected = _rising_means(points)
    got = {r["score"]: r["calibrated_proba"] for r in calibrate(judged, judged.select("score").distinct()).collect()}
    assert got == pytest.approx(expected)
    outside = calibrate(judged, spark.createDataFrame([(-1.0,), (0.0125,), (2.0,)], "score double")).collect()
    assert [r["calibrated_proba"] for r in outside] == pytest.approx([expected[0.0], (expected[0.0] + expected[0.025]) / 2, expected[0.975]])


def test_calibrated_scores_keep_their_order(spark, tiny):
    rows = calibrated_oot_scores(spark, tiny).toPandas()
    assert len(rows) and not rows.duplicated(["run_id", presets.ID_COL]).any()
    for _, run in rows.groupby("run_id"):
        run = run.sort_values("score")
        assert run["calibrated_proba"].between(0, 1).all() and run["calibrated_proba"].is_monotonic_increasing


def _index(base, batch):
    """Population stability index of one feature, straight from its definition."""
    numbers = sorted(v for v in base if isinstance(v, float))
    edges = sorted({next(v for i, v in enumerate(numbers, 1) if i * 10 >= k * len(numbers)) for k in range(1, 10)}) if numbers else []
    place = [[sum(e < v for e in edges) if isinstance(v, float) else v for v in rows] for rows in (base, batch)]
    total = 0.0
    for b in {*place[0], *place[1]}:
        then, now = (max(rows.count(b) / len(rows), 0.0001) for rows in place)
        total += (now - then) * math.log(now / then)
    return total


def test_drift_follows_its_definition(spark):
    base = [(float(k * k % 37) if k % 6 else None, ["a", "b", None, ""][k % 4]) for k in range(90)]
    files = {
        "same": base,
        "moved": [(float(k), "a") for k in range(25)],
        "new": [(None, "unseen"), (None, "b"), (1000.0, None)],
    }
    rows = [(name, *row) for name, part in files.items() for row in part]
    got = stability_index(
        spark.createDataFrame(base, "n double, t string"), spark.createDataFrame(rows, "f string, n double, t string"), ["n", "t"], "f",
    ).collect()
    assert len(got) == 6
    for r in got:
        i = ["n", "t"].index(r["feature"])
        assert r["rows"] == len(files[r["f"]])
        assert r["psi"] == pytest.approx(_index([b[i] for b in base], [b[i] for b in files[r["f"]]]), abs=1e-9)


def test_every_file_and_feature_has_a_drift(spark, tiny):
    found = batch_drift(spark, tiny).toPandas()
    assert found.columns.tolist() == ["file_name", "feature", "rows", "psi"]
    assert len(found) == found["file_name"].nunique() * found["feature"].nunique() and (found["psi"] >= 0).all()
