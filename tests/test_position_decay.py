"""Bootstrap intervals of the decay by position, against all possible resamples of small segments."""

import itertools

import numpy as np
import pytest

from placelens import queries as q
from placelens.operators import position_decay as pd_op

DDL = "campaign_id string, segment string, order long, total_clicks long"

# Made-up campaigns: clicks by position.
SMALL = {"a": {1: [10], 2: [4]}, "b": {1: [20, 30], 2: [9]}, "c": {1: [5]}, "d": {2: [50], 3: [2]}, "e": {1: [12], 2: [6], 3: [1]}}


def every_resample(order):
    """The relative mean of a position in all ordered draws of as many campaigns as there are."""
    found = []
    for draw in itertools.product(SMALL.values(), repeat=len(SMALL)):
        first = [v for c in draw for v in c.get(1, [])]
        own = [v for c in draw for v in c.get(order, [])]
        if own and sum(first):
            found.append((sum(own) / len(own)) / (sum(first) / len(first)))
    return np.array(found)


def test_small_segment(spark, monkeypatch):
    monkeypatch.setattr(pd_op, "BLOCK", 2)     # several blocks for five campaigns
    rows = [(c, "vip", o, v) for c, per in SMALL.items() for o, vs in per.items() for v in vs]
    rows += [("z", "VIP", 2, 3), ("y", None, 1, 3), ("y", "vip", None, 3), ("y", "vip", 1, None), ("w", "none", 1, 0)]
    df = spark.createDataFrame(rows, DDL)
    got = {(r["segment"], r["order"]): r for r in pd_op.position_decay(df, seed=3).collect()}
    assert sorted(got) == [("VIP", 2), ("none", 1), ("vip", 1), ("vip", 2), ("vip", 3)]
    assert got["VIP", 2]["relative"] is None and got["none", 1]["low"] is None
    assert tuple(got["vip", 1])[4:] == (1.0, 1.0, 1.0)
    for order in (2, 3):
        r, possible = got["vip", order], every_resample(order)
        assert r["campaigns"] == sum(order in per for per in SMALL.values())
        assert np.mean(possible <= r["low"]) >= 0.01 and np.mean(possible < r["low"]) <= 0.05
        assert np.mean(possible >= r["high"]) >= 0.01 and np.mean(possible > r["high"]) <= 0.05
    again = {(r["segment"], r["order"]): r for r in pd_op.position_decay(df, seed=3).collect()}
    assert got == again


def test_blocks_share_the_draws():
    sizes = np.array([5, 0, 9, 1, 7])
    parts = np.array([pd_op._draws(sizes, b, 4000, [1, 2]) for b in range(5)])
    assert (parts.sum(0) == sizes.sum()).all() and not parts[1].any()
    assert parts.mean(1) == pytest.approx(sizes, rel=0.05)
    assert parts.var(1)[2] == pytest.approx(22 * (9 / 22) * (13 / 22), rel=0.15)


def test_odd_tables(spark, odd_dir):
    rows = q.link_position_decay(spark, odd_dir).collect()
    assert rows and all(r["low"] <= r["high"] for r in rows if r["low"] is not None)
    assert all((r["relative"], r["low"], r["high"]) == (1, 1, 1) for r in rows if r["order"] == 1 and r["relative"])


def test_blocks_added_up_together_give_the_same_rows(spark, monkeypatch):
    from placelens.operators import position_decay as decay
    rows = [("s", f"c{c}", o, (c * 7 + o * 3) % 11) for c in range(60) for o in range(1, 4 + c % 3)]
    df = spark.createDataFrame(rows, "segment string, campaign_id string, order long, total_clicks long")
    monkeypatch.setattr(decay, "BLOCK", 8)
    found = []
    for together in (1, 8):
        monkeypatch.setattr(decay, "TOGETHER", together)
        found.append(sorted(map(tuple, decay.position_decay(df, resamples=50).collect())))
    assert found[0] == found[1] and len(found[0]) == 5
