"""Exact, engine-independent means.

Floating-point sums depend on the order rows are added in, which differs from
run to run in a distributed aggregate.  Channel values are therefore summed as
the decimal numbers that they are written as, which is exact, and sums can be
added up again later.  A sum has a part for each size of number:

* ``micro``: values below 1e9 with up to six decimals, which is what devices
  send, as an integer count of millionths;
* ``fine``: values below 1e9 with more decimals, exact to the 18th;
* ``large``: values from 1e9 to 1e20;
* ``huge``: larger ones, as doubles scaled down so that no sum overflows.

:func:`rounded_mean` is the exact mean rounded half to even at four decimals (the
panel's mean), :func:`exact_mean` the double next to the exact mean.  Only means
with a ``huge`` part have the ordinary precision of doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MICRO = 1_000_000
LARGE, HUGE = 1e9, 1e20
HUGE_SCALE = 2.0 ** 64
_TYPES = {"micro": "decimal(38,0)", "fine": "decimal(38,18)", "large": "decimal(38,8)", "huge": "double"}


def stored_sum() -> T.StructType:
    """The type of a sum in a stored table."""
    return T.StructType([T.StructField(name, T.DoubleType() if kind == "double" else T.DecimalType(38, int(kind[11:-1])))
                         for name, kind in _TYPES.items()])


def micro_sum(value: Column) -> Column:
    """Aggregate: the exact sum of ``value`` (nulls skipped), with a null for each part that no value needs."""
    size, millionths = F.abs(value), F.rint(value * F.lit(float(MICRO)))
    short = (size < LARGE) & (millionths / F.lit(float(MICRO)) == value)
    return F.struct(
        F.sum(F.when(short, millionths.cast("long").cast("decimal(18,0)"))).alias("micro"),
        F.sum(F.when(~short & (size < LARGE), value.try_cast(_TYPES["fine"]))).alias("fine"),
        F.sum(F.when((size >= LARGE) & (size < HUGE), value.try_cast(_TYPES["large"]))).alias("large"),
        F.sum(F.when(size >= HUGE, value / F.lit(HUGE_SCALE))).alias("huge"))


def merge_sums(total: Column) -> Column:
    """Aggregate: the sum of several sums."""
    return F.struct(*[F.sum(total[part]).alias(part) for part in _TYPES])


def _fine_total(total: Column) -> Column:
    """The micro and fine parts as one decimal."""
    return ((total["micro"] * F.lit("0.000001").cast("decimal(6,6)")).cast(_TYPES["fine"])
            + F.coalesce(total["fine"], F.lit(0).cast(_TYPES["fine"]))).cast(_TYPES["fine"])


def _large_mean(total: Column, count: Column) -> Column:
    """The mean where a part for large or huge values is present; null elsewhere."""
    rest = F.coalesce(_fine_total(F.struct(F.coalesce(total["micro"], F.lit(0)).alias("micro"), total["fine"].alias("fine"))), F.lit(0))
    large = (F.coalesce(total["large"], F.lit(0)) + rest.cast(_TYPES["large"])).cast(_TYPES["large"])
    return (F.when(total["huge"].isNotNull(), (total["huge"] + large.cast("double") / F.lit(HUGE_SCALE)) / count * F.lit(HUGE_SCALE))
            .when(total["large"].isNotNull(), (large / count.cast("decimal(18,0)")).cast("double")))


def _round_fine(total: Column, count: Column, places: int) -> Column:
    """The mean of a decimal total, rounded half to even.

    Division keeps 18 decimals.  A quotient that lies half way between two results
    may have been rounded itself, so there the total decides.
    """
    mean = (total / count.cast("decimal(18,0)")).cast("decimal(38,18)")
    short = F.round(mean, places + 1)
    half_way = (mean == short) & (F.pmod((short * F.lit(10 ** (places + 1))).cast("long"), F.lit(10)) == 5)
    beyond = total - (short.cast(f"decimal(20,{places + 1})") * count.cast("decimal(18,0)")).cast("decimal(38,18)")
    nudge = F.signum(beyond).cast("decimal(1,0)") * F.lit("0.000000000000000001").cast("decimal(18,18)")
    return F.bround(F.when(half_way, (mean + nudge).cast("decimal(38,18)")).otherwise(mean), places).cast("double")


def rounded_mean(total: Column, count: Column, places: int = 4) -> Column:
    """Exact mean of the summed values, rounded half to even at ``places``.

    ``total`` comes from :func:`micro_sum`.  Its millionths, divided by
    ``count * 10**(6 - places)``, are split into an integer quotient and
    remainder, so the rounding decision is exact.  Null when ``count`` is 0.
    """
    divisor = (count * F.lit(10 ** (6 - places))).cast("decimal(20,0)")
    quotient = F.call_function("div", total["micro"], divisor)
    remainder = total["micro"] - quotient * divisor
    # ``div`` truncates towards zero; step down to floor division.
    negative = remainder < 0
    quotient = F.when(negative, quotient - 1).otherwise(quotient)
    remainder = F.when(negative, remainder + divisor).otherwise(remainder)
    twice = remainder * 2
    bump = (twice > divisor) | ((twice == divisor) & (F.pmod(quotient, F.lit(2)) == 1))
    units = quotient + F.when(bump, F.lit(1)).otherwise(F.lit(0))
    scale = F.lit(float(10 ** places))
    large = _large_mean(total, count)
    fine = _fine_total(F.struct(F.coalesce(total["micro"], F.lit(0)).alias("micro"), total["fine"].alias("fine")))
    return (F.when(count == 0, F.lit(None).cast("double"))
            .when(total["large"].isNotNull() | total["huge"].isNotNull(), F.when(F.abs(large) < 1e11, F.rint(large * scale) / scale).otherwise(large))
            .when(total["fine"].isNotNull(), _round_fine(fine, count, places))
            .otherwise(units.cast("double") / scale))


def exact_mean(total: Column, count: Column) -> Column:
    """The double nearest to the exact mean; null when ``count`` is 0.

    For values with up to six decimals both operands are integers that a double
    holds exactly (sums below 2**53 millionths), and IEEE division rounds correctly.
    """
    fine = _fine_total(F.struct(F.coalesce(total["micro"], F.lit(0)).alias("micro"), total["fine"].alias("fine")))
    return (F.when(count == 0, F.lit(None).cast("double"))
            .when(total["large"].isNotNull() | total["huge"].isNotNull(), _large_mean(total, count))
            .when(total["fine"].isNotNull(), fine.cast("double") / count)
            .otherwise(total["micro"].cast("double") / (count * F.lit(MICRO)).cast("double")))
