"""Quantiles that stay exact without holding a group in one task's memory.

Spark's ``percentile`` keeps every value of a group in memory, which fails
when one endpoint holds a third of all pings.  ``exact_quantiles`` gives each
group a mergeable sketch instead.  A sketch of few values holds them all, so small
groups are done.  For large ones it brackets each wanted order statistic between
two values, and a second pass counts: values outside of all brackets only add to
the number of values below the next one, and only those inside are kept, as
(value, multiplicity), and ranked.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from pingscope.functions.numeric import is_valid_number


#: Tasks that may share the second pass over one large group.
COPIES = 16


def _name(q: float) -> str:
    text = f"{q:.6f}".rstrip("0").rstrip(".").replace(".", "_")
    return f"q{text}"


def sketch_error(size: int) -> float:
    """Rank error, as a share of all values, that a KLL sketch of this size keeps with 99 % confidence."""
    return 2.3 / size ** 0.9


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float],
                    names: Sequence[str] | None = None, sketch_size: int = 2000) -> DataFrame:
    """Linear-interpolation quantiles of ``value`` per group of ``keys``.

    Null and NaN values are left out.  Returns the keys, ``n`` (values
    counted) and one column per probability (named by ``names``).

    Brackets reach four times the sketch's error to either side, so one
    probability needs about eight times :func:`sketch_error` of a group's distinct
    values to be ranked; choose a larger sketch for fewer, huger groups.  Should
    a bracket ever miss its rank, the job fails instead of returning a wrong value.
    """
    keys, names = list(keys), list(names) if names else [_name(q) for q in probs]
    # The group is carried as one struct: struct equality treats null fields
    # as equal, so a null key is a group of its own and joins stay equi-joins.
    values = df.where(is_valid_number(value)).select(F.struct(*keys).alias("_g"), F.col(value).cast("double").alias("_v"))
    error = sketch_error(sketch_size)
    low, high = (F.array(*[F.lit(float(min(1, max(0, q + side * 4 * error)))) for q in probs]) for side in (-1, 1))
    sketches = values.groupBy("_g").agg(F.count(F.lit(1)).alias("_n"), F.kll_sketch_agg_double("_v", sketch_size).alias("_s"))
    whole = F.col("_n") <= sketch_size
    positions = {name: F.lit(float(q)) * (F.col("_n") - 1).cast("double") for q, name in zip(probs, names)}
    columns = [F.col(f"_g.{k}").alias(k) for k in keys]

    # Sketches tell values at fixed shares only.  With more shares than values, each value has one well inside of its own share.
    shares = sketch_size + 1
    listed = F.kll_sketch_get_quantile_double("_s", F.array(*[F.lit((i + 0.5) / shares) for i in range(shares)]))

    def held(rank):
        return F.get("_held", F.floor((rank + 0.5) * shares / F.col("_n")).cast("int"))

    small = sketches.where(whole).select("_g", "_n", listed.alias("_held")).select(*columns, F.col("_n").alias("n"), *[
        (held(F.floor(at)) + (at - F.floor(at)) * (held(F.ceil(at)) - held(F.floor(at)))).alias(name) for name, at in positions.items()])
    brackets = sketches.where(~whole).select("_g", "_n", F.kll_sketch_get_quantile_double("_s", low).alias("_low"), F.kll_sketch_get_quantile_double("_s", high).alias("_high"))

    # Brackets are few, so each is hashed, in several copies, between which a large group's values are divided.
    copies = brackets.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(COPIES - 1)))).hint("shuffle_hash")
    placed = values.withColumn("_copy", F.pmod(F.hash("_v"), F.lit(COPIES))).join(copies, ["_g", "_copy"])
    inside, gap = F.lit(False), F.lit(0)
    for i in range(len(probs)):
        inside = inside | F.col("_v").between(F.col("_low")[i], F.col("_high")[i])
        gap = gap + (F.col("_v") > F.col("_high")[i]).cast("int")
    counted = placed.groupBy("_g", F.when(~inside, gap).alias("_gap"), F.when(inside, F.col("_v")).alias("_in")).agg(
        F.count(F.lit(1)).alias("_c"), F.max("_v").alias("_v"), F.max("_n").alias("_n"))
    upto = F.sum("_c").over(Window.partitionBy("_g").orderBy("_v"))
    ranked = counted.withColumn("_upto", upto).where(F.col("_in").isNotNull())

    def at_rank(rank):
        return F.max(F.when((F.col("_upto") - F.col("_c") <= rank) & (rank < F.col("_upto")), F.col("_in")))

    picks = [F.max("_n").alias("n")]
    for name, position in positions.items():
        picks += [at_rank(F.floor(position)).alias(f"_{name}_lo"), at_rank(F.ceil(position)).alias(f"_{name}_hi"), F.max(position - F.floor(position)).alias(f"_{name}_part")]

    def interpolated(name):
        lo, hi = F.col(f"_{name}_lo"), F.col(f"_{name}_hi")
        missed = F.raise_error(F.lit("a quantile lies outside of its bracket; use a larger sketch")).cast("double")
        return F.when(lo.isNotNull() & hi.isNotNull(), lo + F.col(f"_{name}_part") * (hi - lo)).otherwise(missed).alias(name)
    return small.unionByName(ranked.groupBy("_g").agg(*picks).select(*columns, "n", *map(interpolated, names)))


def approx_quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float],
                     names: Sequence[str] | None = None, rank_error: float = 0.001) -> DataFrame:
    """Quantiles from a mergeable sketch with a bounded rank error.

    Each returned value is one of the group's values whose rank is within
    ``rank_error * n`` of ``q * n``; memory per group is bounded by the
    sketch size, not the group size.
    """
    names = list(names) if names else [_name(q) for q in probs]
    accuracy = int(math.ceil(1.0 / rank_error))
    qs = F.percentile_approx(F.col(value), list(probs), accuracy)
    agg = (df.where(is_valid_number(value)).groupBy(*keys)
           .agg(F.count(F.lit(1)).alias("n"), qs.alias("_q")))
    return agg.select(*keys, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
