"""Mixing sources to target weights by temperature.

A source with token share ``p`` gets the weight ``p^a / sum(p^a)``. The
exponent ``a`` (1 keeps the shares, 0 levels all sources) is bisected to the
flattest mix that meets an entropy target or a limit on repetition. The
weights are then realised as training order: each source is dealt into buckets
of documents, every pass over a source visits its buckets in a new order, and
each block of the result takes the sources' next buckets, shuffled together.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickweave.llm.common import WORD, named, settled

# Exponents tried by one aggregation; each narrows the interval to a 16th, as
# four bisection steps would.
PROBES = 15
ROUNDS = 8


@dataclass(frozen=True)
class Mix:
    """The chosen exponent, the tokens to draw and what turns a source's share
    ``p`` into its weight: ``p ** exponent / norm``."""

    exponent: float
    budget: float
    norm: float
    total: int


def document_tokens(text: Column) -> Column:
    """Words of the text plus one for the end of the document; null is an empty text."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)) + F.lit(1)


def choose_mix(sources: DataFrame, budget: float | None = None, max_passes: float = 4.0,
               target_entropy: float | None = None) -> Mix:
    """The flattest mix of ``sources`` (``tokens`` of each) within the limits.

    ``budget`` is the number of tokens to draw; by default just enough for
    every document to appear at least once. No source is passed over more than
    ``max_passes`` times, and the entropy of the weights (in nats) is at most
    ``target_entropy``. A budget beyond ``max_passes`` times all tokens is cut to
    that. Only sums over the sources reach the caller, not the sources.
    """
    total, least, most = sources.agg(F.sum("tokens"), F.min("tokens"), F.max("tokens")).first()
    if not total:
        return Mix(1.0, 0.0, 1.0, 0)
    if budget is not None:
        budget = min(float(budget), max_passes * total)
    low_share, top_share = least / total, most / total
    share = F.col("tokens") / F.lit(float(total))

    def meets(a: float, norm: float, weighted_log: float) -> bool:
        drawn = budget / total if budget is not None else norm / top_share ** (a - 1)
        passes = drawn * low_share ** (a - 1) / norm
        entropy = math.log(norm) - a * weighted_log / norm
        return (passes <= max_passes * (1 + 1e-9)
                and (target_entropy is None or entropy <= target_entropy))

    low, high = 0.0, 1.0
    for _ in range(ROUNDS):
        step = (high - low) / (PROBES + 1)
        tried = [low + step * i for i in range(PROBES + 1)]
        powers = F.array(*[F.pow(share, F.lit(a)) for a in tried])
        sums = (sources.select(F.posexplode(powers).alias("i", "power"), F.log(share).alias("log"))
                .groupBy("i").agg(F.sum("power").alias("norm"), F.sum(F.col("power") * F.col("log")).alias("wl")))
        fits = [r["i"] for r in sums.collect() if meets(tried[r["i"]], r["norm"], r["wl"])]
        first = min(fits, default=PROBES + 1)
        low, high = low + step * max(first - 1, 0), low + step * first
        if high == 0.0:
            break
    norm = sources.agg(F.sum(F.pow(share, F.lit(high)))).first()[0]
    drawn = budget if budget is not None else total * norm / top_share ** (high - 1)
    return Mix(high, drawn, norm, total)


def mix_sources(docs: DataFrame, source_col: str = "source", id_col: str = "doc_id", text_col: str = "text",
                budget: float | None = None, max_passes: float = 4.0, target_entropy: float | None = None,
                block_tokens: int = 1_000_000, seed: int = 17) -> DataFrame:
    """The training order of ``docs``: each document once per pass that draws it, as
    ``document`` (the whole row), ``source_weight``, ``copy`` (0 for the first pass),
    ``block`` and ``position``.

    Read the blocks in order and each block by ``position``. Every block holds the
    sources in their weights; a source's last, partial pass ends with the last
    document that fits its budget. Rows without a source form a source of their
    own, empty texts cost one token, repeated rows count separately, and an empty
    table stays empty. ``choose_mix`` explains the limits.
    """
    rows = docs.select(
        F.struct(*map(named, docs.columns)).alias("document"),
        F.coalesce(F.concat(F.lit("="), named(source_col).cast("string")), F.lit("")).alias("key"),
        F.xxhash64(F.lit(seed), named(id_col), named(text_col)).alias("spot"),
        document_tokens(named(text_col)).alias("n"))
    sizes = settled(rows.select("key", "spot", "n"), "document-sizes")
    sources = settled(sizes.groupBy("key").agg(F.sum("n").alias("tokens")), "source-sizes")
    mix = choose_mix(sources, budget, max_passes, target_entropy)
    blocks = max(1, round(mix.budget / block_tokens))
    weight = F.pow(F.col("tokens") / F.lit(float(max(mix.total, 1))), F.lit(mix.exponent)) / F.lit(mix.norm)
    # One bucket of each source goes into each block, so a source has as many
    # buckets as one pass over it has blocks.
    goals = settled(
        sources.select("key", "tokens", weight.alias("weight"))
        .withColumn("quota", F.greatest(F.round(F.col("weight") * mix.budget), F.lit(1.0)).cast("long"))
        .withColumn("buckets", F.greatest(F.ceil(F.col("tokens") * blocks / F.col("quota")), F.lit(1)).cast("long")),
        "source-goals")
    draws = _bucket_draws(sizes, goals, blocks, seed)
    return (_dealt(rows.drop("n"), goals.select("key", "buckets"))
            .join(draws, ["key", "bucket"])
            .withColumn("position", F.xxhash64("spot", "copy"))
            .where(F.col("last").isNull() | (F.col("position") <= F.col("last")))
            .select("document", F.col("weight").alias("source_weight"), "copy", "block", "position"))


def lay_out(docs: DataFrame, **options) -> DataFrame:
    """``docs`` as ``mix_sources`` draws them, with their own columns only: each block
    is one run of rows in a file, in training order."""
    return (mix_sources(docs, **options).select("document", "block", "position")
            .repartition("block").sortWithinPartitions("block", "position").select("document.*"))


def _dealt(rows: DataFrame, goals: DataFrame) -> DataFrame:
    return (rows.join(goals, "key")
            .withColumn("bucket", F.pmod(F.xxhash64("spot"), F.col("buckets"))).drop("buckets"))


def _bucket_draws(sizes: DataFrame, goals: DataFrame, blocks: int, seed: int) -> DataFrame:
    """One row per bucket and pass that is drawn: its ``block`` and, where the
    budget ends inside it, the ``last`` position that still fits."""
    dealt = _dealt(sizes, goals.select("key", "buckets"))
    buckets = settled(dealt.groupBy("key", "bucket").agg(F.sum("n").alias("size")), "buckets")
    passes = F.ceil(F.col("quota") / F.col("tokens")).cast("int")
    order = (Window.partitionBy("key", "copy").orderBy(F.xxhash64(F.lit(seed), "bucket", "copy"), "bucket")
             .rowsBetween(Window.unboundedPreceding, -1))
    drawn = settled(
        buckets.join(goals, "key")
        .select("*", F.explode(F.sequence(F.lit(0), passes - 1)).alias("copy"))
        .withColumn("start", F.col("copy") * F.col("tokens") + F.coalesce(F.sum("size").over(order), F.lit(0)))
        .where("start < quota")
        .withColumn("block", F.least(F.floor(F.col("start") * blocks / F.col("quota")), F.lit(blocks - 1))),
        "bucket-draws")
    # The budget ends inside at most one bucket of each source; only those are ordered by document.
    cut = drawn.where("start + size > quota").select("key", "bucket", "copy", "start", "quota")
    inside = Window.partitionBy("key", "bucket").orderBy("turn")
    ends = (dealt.join(cut, ["key", "bucket"])
            .withColumn("turn", F.xxhash64("spot", "copy"))
            .withColumn("filled", F.col("start") + F.sum("n").over(inside))
            .groupBy("key", "bucket", "copy")
            .agg(F.coalesce(F.max(F.when(F.col("filled") <= F.col("quota"), F.col("turn"))),
                            F.lit(-(1 << 63))).alias("last")))
    return (drawn.select("key", "bucket", "copy", "block", "weight")
            .join(ends, ["key", "bucket", "copy"], "left"))
