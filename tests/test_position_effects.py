"""Campaign-adjusted position effects equal a direct least-squares solve."""

import math
import random

import numpy as np
import pytest

from placelens import queries as q
from placelens.operators.position_effects import campaign_adjusted_effect

DDL = "campaign_id string, order long, total_clicks double"


def direct(rows):
    """Least squares with a column per campaign and per position but the lowest, for linked tables."""
    campaigns, orders = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    a = np.zeros((len(rows), len(campaigns) + len(orders)))
    for k, (campaign, order, _) in enumerate(rows):
        a[k, campaigns.index(campaign)] = a[k, len(campaigns) + orders.index(order)] = 1
    a = np.delete(a, len(campaigns), axis=1)
    found = np.linalg.lstsq(a, np.array([r[2] for r in rows]), rcond=None)[0][len(campaigns):]
    return dict(zip(orders, [0.0, *found]))


def made_up_rows():
    rng = random.Random(7)
    rows = []
    for c in range(60):
        level, size = rng.uniform(0, 1000), rng.choice([1, 2, 3, 8, 25])
        rows += [(f"c{c}", k, level - 20 * k + rng.gauss(0, 30)) for k in range(2, 2 + size) if rng.random() < 0.8]
    return rows + rows[:10]


def test_equals_direct_solve(spark):
    rows = made_up_rows()
    odd = [("x", None, 5.0), ("c1", 3, None), ("c1", 3, math.nan)]
    got = {r["order"]: r for r in campaign_adjusted_effect(spark.createDataFrame(rows + odd, DDL)).collect()}
    expected = direct(rows)
    assert sorted(got) == sorted(expected)
    for order, effect in expected.items():
        values = [v for _, o, v in rows if o == order]
        assert got[order]["effect"] == pytest.approx(effect, abs=1e-6)
        assert (got[order]["rows"], got[order]["mean"]) == (len(values), pytest.approx(sum(values) / len(values)))


def test_unlinked_positions_and_laws(spark):
    rows = [("a", 1, 10.0), ("a", 2, 7.0), ("b", 2, 5.0), ("b", 3, 1.0), ("c", 8, 3.0), ("c", 9, 4.0), ("d", 5, 1.0)]
    got = {r["order"]: r["effect"] for r in campaign_adjusted_effect(spark.createDataFrame(rows, DDL)).collect()}
    assert got == {1: 0.0, 2: pytest.approx(-3), 3: pytest.approx(-7), 5: None, 8: None, 9: None}
    moved = [(c, o, v + 100 * (c == "b")) for c, o, v in rows] + [("e", 2, 1e6)]
    again = {r["order"]: r["effect"] for r in campaign_adjusted_effect(spark.createDataFrame(moved, DDL)).collect()}
    assert all(again[k] == (v if v is None else pytest.approx(v, abs=1e-6)) for k, v in got.items())
    assert campaign_adjusted_effect(spark.createDataFrame([], DDL)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_errors_sum_to_nothing(spark, data_root, folder):
    """Within each position, the values less their campaign's and their position's number cancel out."""
    sf = f"{data_root}/{folder}"
    effects = {r["order"]: r["effect"] for r in q.campaign_adjusted_position_effect(spark, sf).collect()}
    rows = [(r["campaign_id"], r["order"], r["total_clicks"]) for r in q.select_positions(spark, sf).collect()
            if r["total_clicks"] is not None and effects.get(r["order"]) is not None]
    levels = {}
    for campaign, order, value in rows:
        levels.setdefault(campaign, []).append(value - effects[order])
    errors = {}
    for campaign, order, value in rows:
        level = sum(levels[campaign]) / len(levels[campaign])
        errors[order] = errors.get(order, 0.0) + value - effects[order] - level
    scale = max(abs(v) for _, _, v in rows)
    assert max(map(abs, errors.values())) < 1e-6 * scale
