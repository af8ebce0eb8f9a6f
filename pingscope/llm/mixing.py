"""Mixing sources to target weights.

Each source's share of tokens is raised to an exponent between 0 (all sources
alike) and 1 (as they are).  The exponent is found by bisection: the smallest
that keeps repetition within a limit, or the one whose weights have a wanted
entropy.  The weights are then realised exactly: every source is read in
passes, each a new random permutation of its documents, until its part of the
token budget is spent, and is dealt to blocks that all hold the same mixture.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window, functions as F

from pingscope.llm.store import keep

#: How often a document may be used at most.
MAX_REPEATS = 2.0
#: Tokens of a block of the mixture.
BLOCK_TOKENS = 1 << 20
#: Rows of a part of a pass, about; parts are put in order apart from each other.
_CELL_ROWS = 1 << 17


def weights(tokens: Sequence[float], exponent: float, sources: Sequence[int] | None = None) -> np.ndarray:
    """Normalised weight of a source with each of these token counts, which so many ``sources`` (else one) have."""
    tokens, sources = np.asarray(tokens, float), np.ones(len(tokens)) if sources is None else np.asarray(sources)
    raised = np.where(tokens > 0, (tokens / tokens.max()) ** exponent, 0)
    return raised / (raised * sources).sum()


def entropy(shares: Sequence[float], sources: Sequence[int] | None = None) -> float:
    shares = np.asarray(shares, float)
    sources = np.ones(len(shares)) if sources is None else np.asarray(sources)
    some = shares > 0
    return float(-(sources[some] * shares[some] * np.log(shares[some])).sum())


def passes(tokens: Sequence[float], exponent: float, budget: float | None, sources: Sequence[int] | None = None) -> np.ndarray:
    """How often each source is read; without a budget, at least once."""
    tokens = np.asarray(tokens, float)
    often = weights(tokens, exponent, sources) / np.where(tokens > 0, tokens, 1)
    return np.round(often * (budget or 1 / often[often > 0].min()), 9)


def find_exponent(tokens: Sequence[float], max_repeats: float = MAX_REPEATS, target_entropy: float | None = None, budget: float | None = None, sources: Sequence[int] | None = None) -> float:
    """Bisect the exponent; both repetition and entropy fall as it grows.

    An entropy below that of the sources as they are takes an exponent above 1.
    """
    total = float(np.dot(tokens, np.ones(len(tokens)) if sources is None else sources))
    if budget and budget > max_repeats * total:
        raise ValueError("the token budget is larger than all sources repeated as often as allowed")

    def too_low(exponent: float) -> bool:
        if target_entropy is not None:
            return entropy(weights(tokens, exponent, sources), sources) > target_entropy
        return passes(tokens, exponent, budget, sources).max() > max_repeats

    low, high = 0.0, 1.0
    if not too_low(low):
        return low
    while target_entropy is not None and too_low(high):
        low, high = high, 2 * high
        if high > 1 << 20:
            raise ValueError(f"no exponent gives these sources an entropy of {target_entropy}")
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if too_low(middle) else (low, middle)
    return high


def mix_sources(docs: DataFrame, max_repeats: float = MAX_REPEATS, target_entropy: float | None = None, budget: int | None = None,
                block_tokens: int = BLOCK_TOKENS, seed: int = 0, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """One row per use of a document in the mixture.

    Returns ``id``, ``source``, ``n_tokens`` (words between white space),
    ``weight`` (of the source), ``use`` (0 for the first pass), ``block`` and
    ``place``; training order is by block and place.  Without ``budget`` the
    mixture is as small as it can be with every document in it.

    A null source is a source of its own.  Null and empty texts have no tokens
    and take part in full passes.  Rows with equal ids count as one document
    with all their tokens; rows without an id too.  An empty table gives an
    empty mixture.
    """
    words = F.coalesce(F.regexp_count(text_col, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("bigint")
    rows = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), words.alias("n_tokens"))
    rows = keep(rows.groupBy("id").agg(F.min("source").alias("source"), F.sum("n_tokens").alias("n_tokens")), "document-tokens")
    totals = keep(rows.groupBy(F.col("source").alias("of")).agg(F.sum("n_tokens").alias("total"), F.count("*").alias("rows")), "source-tokens")
    # Only the token counts matter for the exponent.  So many different ones add up to at least half the square of
    # their number: the driver gets fewer rows than twice the square root of all tokens, however many sources there are.
    alike = totals.where("total > 0").groupBy("total").agg(F.count("*").alias("sources")).collect()
    weight, often = F.lit(0.0), F.lit(1.0)
    if alike:
        tokens, sources = [float(r.total) for r in alike], [r.sources for r in alike]
        exponent, most = find_exponent(tokens, max_repeats, target_entropy, budget, sources), max(range(len(tokens)), key=tokens.__getitem__)
        # The largest source's weight and passes give those of all others.
        top, reads = (float(x[most]) for x in (weights(tokens, exponent, sources), passes(tokens, exponent, budget, sources)))
        ratio = F.col("total") / tokens[most]
        weight = F.when(F.col("total") > 0, top * F.pow(ratio, F.lit(exponent))).otherwise(0.0)
        often = F.when(F.col("total") > 0, F.round(reads * F.pow(ratio, F.lit(exponent - 1)), 9)).otherwise(0.0 if budget else 1.0)
    plan = totals.select("of", "total", weight.alias("weight"), often.alias("passes"))
    cell_count = 1 << max(10, ((totals.agg(F.max("rows")).first()[0] or 0) // _CELL_ROWS).bit_length())

    uses = rows.join(plan, F.col("source").eqNullSafe(F.col("of"))).where("passes > 0").drop("of")
    uses = uses.withColumn("use", F.explode(F.sequence(F.lit(0), (F.ceil("passes") - 1).cast("int"))))
    uses = uses.withColumn("draw", F.xxhash64(F.lit(seed), "use", "id")).withColumn("cell", F.pmod("draw", F.lit(cell_count)))
    cells = uses.groupBy("source", "use", "cell").agg(F.sum("n_tokens").alias("cell_tokens"))
    before = F.sum("cell_tokens").over(Window.partitionBy("source", "use").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1))
    cells = cells.select(F.col("source").alias("of"), F.col("use").alias("of_use"), F.col("cell").alias("of_cell"), F.coalesce(before, F.lit(0)).alias("before"))
    inside = F.sum("n_tokens").over(Window.partitionBy("source", "use", "cell").orderBy("draw", "id").rowsBetween(Window.unboundedPreceding, -1))
    uses = uses.withColumn("inside", F.coalesce(inside, F.lit(0))).join(
        cells, F.col("source").eqNullSafe(F.col("of")) & (F.col("use") == F.col("of_use")) & (F.col("cell") == F.col("of_cell")))
    start = F.col("before") + F.col("inside")
    uses = uses.withColumn("start", start).where((F.col("use") + 1 <= F.col("passes")) | (F.col("start") < (F.col("passes") - F.col("use")) * F.col("total")))
    block = F.coalesce(F.floor(F.try_divide(F.col("use") * F.col("total") + F.col("start"), F.col("weight") * block_tokens)), F.lit(0))
    return uses.select("id", "source", "n_tokens", "weight", "use", block.alias("block"), F.xxhash64(F.lit("place"), "draw").alias("place"))
