"""Whitened vectors against a plain computation on whole numbers."""

from __future__ import annotations

import numpy as np

from flowwatch.llm import whitening

ODD = [(None, [1.0, 2.0, 3.0, 4.0]), (7, None), (8, [float("nan"), 1.0, 1.0, 1.0]), (9, [None, 1.0, 1.0, 1.0]), (10, [float("inf"), 1.0, 1.0, 1.0]), (11, [1.0]), (12, []), (13, [1e300, 0.0, 0.0, 0.0])]


def table(spark, rows):
    return spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, whitened string")


def test_products_of_bit_planes_are_exact():
    draw = np.random.default_rng(1)
    numbers = draw.integers(0, 1 << 40, (150, 3))
    total = whitening.cross_products(whitening.bit_planes(numbers, 40))
    for a in range(3):
        for b in range(a, 3):
            expected = sum(int(x) * int(y) for x, y in zip(numbers[:, a], numbers[:, b]))
            assert sum(int(t) << whitening.LIMB * i for i, t in enumerate(total[:, a, b])) == expected


def test_whitening_matches_a_plain_computation(spark):
    draw = np.random.default_rng(2)
    vectors = draw.normal(size=(500, 4)) @ draw.normal(size=(4, 4)) * 3
    rows = [(i + 100, v.tolist()) for i, v in enumerate(vectors)] + [(100, vectors[0].tolist())] + ODD
    found = whitening.whitening_report(table(spark, rows).repartition(5)).toPandas()
    used = np.array([v for _, v in rows[:501]] + [ODD[0][1]])
    codes = np.floor(64 * used).astype(int).tolist()
    n, sums = len(codes), [sum(c) for c in zip(*codes)]
    away = {i: sum((n * x - s) ** 2 for x, s in zip(c, sums)) for (i, _), c in zip(rows[1:], codes[1:])}
    assert len(found) == 4 * n and set(found["n"]) == {n}
    assert all(away[r.vec_id] == r.deviation for r in found.itertuples() if r.vec_id > 100)
    centred = np.array(codes) - np.array(sums) / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    wide = found[found["vec_id"] > 100].pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    expected = (centred[1:500] @ directions / np.sqrt(values))[:, ::-1]
    assert np.allclose(np.abs(wide), np.abs(expected), atol=1e-9)
    assert np.allclose(np.abs((wide * expected).sum(axis=0)), (expected**2).sum(axis=0))  # one sign for all rows
    assert np.allclose(found.groupby("component")["explained"].first(), values[::-1] / values.sum()) and found["identity_error"].max() < 1e-9


def test_directions_without_spread_give_no_component(spark):
    rows = [(i, [float(i % 5), 2.0, float(i % 5)]) for i in range(40)]
    assert {r.component for r in whitening.whitening_report(table(spark, rows)).collect()} == {1}
    assert whitening.whitening_report(table(spark, rows[:1])).isEmpty() and whitening.whitening_report(table(spark, ODD[1:5])).isEmpty()


def test_deviations_beyond_64_bits_are_null(spark):
    rows = [(0, [0.0]), (1, [2.0**40]), (2, [1.0])]
    found = {r.vec_id: r.deviation for r in whitening.whitening_report(table(spark, rows)).collect()}
    assert set(found.values()) == {None}
    assert whitening.Whitening(2, [3], 9, None, None, None).deviations(np.array([[3], [0]])).to_pylist() == [9, 9]
