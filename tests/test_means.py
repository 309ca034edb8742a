"""Means of tiny, ordinary and huge values against exact fractions."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_EVEN, Decimal, localcontext
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from fleetlens.functions.stats import exact_mean, merge_sums, micro_sum, rounded_mean

HAND_MADE = [
    [0.00005000001], [0.00005], [0.00015], [-0.00005], [-0.00015], [0.00005, 0.00005000001], [0.0000001], [1.23456789e-7, 2e-7],
    [0.1, 0.2, 0.3], [2.5, None, -1.25], [None, None], [0.00004999999999999], [1e9, 0.00005], [123456789012.5, 1.5], [1e15, 1, 2],
    [1e19, -1e19, 3], [1e305], [1e308, 1e308], [1e-300], [0.0, -0.0], [1 / 3, 1 / 7], [99999.99995, 0.00000000001],
]


def expected(values: list) -> tuple[float | None, float | None]:
    own = [Fraction(Decimal(repr(float(v)))) for v in values if v is not None]
    if not own:
        return None, None
    mean = sum(own) / len(own)
    with localcontext() as context:
        context.prec = 800
        rounded = float((Decimal(mean.numerator) / mean.denominator).quantize(Decimal("0.0001"), ROUND_HALF_EVEN))
    return rounded, float(mean)


def random_groups() -> list[list]:
    rng = random.Random(8)
    groups = []
    for places in (1, 4, 5, 6, 9, 12):
        for _ in range(40):
            groups.append([round(rng.uniform(-50, 50), places) for _ in range(rng.choice([1, 2, 3, 7, 16]))])
            groups.append([round(rng.uniform(-0.001, 0.001), places) for _ in range(rng.choice([2, 4, 8]))])
    return groups


def test_means_equal_exact_fractions(spark):
    groups = HAND_MADE + random_groups()
    rows = [(g, None if v is None else float(v), k % 2) for g, values in enumerate(groups) for k, v in enumerate(values)]
    df = spark.createDataFrame(rows, "g long, v double, half int").repartition(4)
    count = F.count("v")
    at_once = df.groupBy("g").agg(micro_sum(F.col("v")).alias("s"), count.alias("n"))
    halves = df.groupBy("g", "half").agg(micro_sum(F.col("v")).alias("s"), count.alias("n"))
    merged = halves.groupBy("g").agg(merge_sums(F.col("s")).alias("s"), F.sum("n").alias("n"))
    for sums in (at_once, merged):
        found = {r.g: (r.rounded, r.mean) for r in sums.select("g", rounded_mean(F.col("s"), F.col("n")).alias("rounded"), exact_mean(F.col("s"), F.col("n")).alias("mean")).collect()}
        for g, values in enumerate(groups):
            rounded, mean = expected(values)
            if mean is None:
                assert found[g] == (None, None)
            elif any(v is not None and abs(v) >= 1e20 for v in values):
                assert found[g] == (pytest.approx(rounded, rel=1e-15), pytest.approx(mean, rel=1e-15))
            else:
                assert found[g][0] == rounded, values
                assert found[g][1] == pytest.approx(mean, rel=4e-16, abs=1e-18), values
