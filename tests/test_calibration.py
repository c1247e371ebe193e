"""Calibrated scores against pooling neighbours by hand, and the laws of the whole job."""

import random

from riskframe.operators import calibration


def pooled(rows):
    """Value of each score: neighbours that fall are merged until none does."""
    blocks = []
    for score in sorted({s for s, _ in rows}):
        labels = [y for s, y in rows if s == score]
        blocks.append([[score], sum(labels), len(labels)])
        while len(blocks) > 1 and blocks[-2][1] / blocks[-2][2] >= blocks[-1][1] / blocks[-1][2]:
            scores, total, n = blocks.pop()
            blocks[-1] = [blocks[-1][0] + scores, blocks[-1][1] + total, blocks[-1][2] + n]
    return {s: total / n for scores, total, n in blocks for s in scores}


def test_calibration_matches_pooling_by_hand(spark):
    rng = random.Random(4)
    rows = [(s := rng.randrange(20) / 20, int(rng.random() < s)) for _ in range(400)]
    df = spark.createDataFrame([*rows, (0.5, None), (None, 1)], "probability double, y int")
    model = calibration.fit_calibration(df, "y")
    want = pooled(rows)
    asked = [*want, 0.0 - 1, 2.0, 0.525]
    got = {r.probability: r.calibrated_probability
           for r in calibration.calibrated(spark.createDataFrame([(a,) for a in asked], "probability double"), model).collect()}
    assert all(abs(got[s] - v) < 1e-9 for s, v in want.items())
    assert got[-1.0] == got[min(want)] and got[2.0] == got[max(want)]
    assert abs(got[0.525] - (want[0.5] + want[0.55]) / 2) < 1e-9
