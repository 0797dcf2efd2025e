"""Bootstrap confidence intervals for grouped Pearson correlations, as one
distributed job.

Multinomial resampling.  Pairs of a group get a deterministic index
0..m-1 from their ordering keys, so results do not depend on partitioning
or row order.  Replicate b draws pair ``pmod(xxhash64(seed, b, j), m)`` for
j = 0..m-1; the draws depend only on (seed, b, j, m), so the draw counts
(weights) are built once per distinct group size and shared by every group
of that size.  Pairs are joined to the weights on (m, index) and reduced to
weighted moments per (group, replicate) with partial aggregation, so no
task ever holds a whole group and no draw reaches the driver.  Each
replicate's r comes from weighted sums of centred values; replicates with
fewer than three distinct pairs or zero variance are dropped.  The mean
and the order statistics at floor(q*k) (0-based) of the k kept replicates
form the result; sorting the at most B replicates of a group is bounded by
the replicate count, not by the data.

Poisson resampling gives every pair an independent Poisson(1) weight per
replicate, drawn from a hash of the pair's keys, so it needs neither an
index nor a join and scales to any number of pairs per group.

Seeded-sequence resampling replays the draws of a ``java.util.Random``
seeded per group, as a driver-side loop calling ``nextInt(m)`` m times per
replicate would make them: replicate b takes outputs b*m .. b*m+m-1 of the
accepted sequence.  The sequence is cut into fixed-size blocks computed in
parallel by jumping the generator ahead; a first pass counts the outputs
``nextInt`` rejects in each block, a running sum over blocks gives each
block's first draw number, and a second pass emits the draw counts of the
replicates that begin in each block.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from splitstat.functions import lcg
from splitstat.functions.stats import MIN_PAIRS, safe_pearson_agg
from splitstat.session import materialize

DEFAULT_REPLICATES = 1000
DEFAULT_SEED = 42
LOWER_Q = 0.025
UPPER_Q = 0.975


def _partitions(df: DataFrame) -> int:
    """Partitions for the replicate stages.

    Pairs are few but each expands to about B rows, so the expansion is
    spread over at least as many partitions as the cluster has cores; the
    explicit count keeps adaptive execution from coalescing the small input
    into a single task before it grows.
    """
    spark = df.sparkSession
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, spark.sparkContext.defaultParallelism, 1)


def _centred(pairs: DataFrame, group_cols: Sequence[str], x: str, ys: Sequence[str],
             keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Complete pairs with values centred on their group means, and per group
    the size, the means and the exact Pearson r of each y (one row per group).

    The complete pairs are checkpointed once, so every branch below reads the
    stored pairs instead of recomputing them from the source.
    """
    complete = F.lit(True)
    for c in (x, *ys):
        complete = complete & F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
    p = materialize(pairs.where(complete).select(
        *group_cols, *keys, F.col(x).cast("double").alias("_x"),
        *[F.col(y).cast("double").alias(f"_y{i}") for i, y in enumerate(ys)],
    ), "bootstrap-pairs")
    stats = p.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("_m"),
        F.avg("_x").alias("_mx"),
        *[F.avg(f"_y{i}").alias(f"_my{i}") for i in range(len(ys))],
        *[safe_pearson_agg("_x", f"_y{i}").alias(f"_r{i}") for i in range(len(ys))],
    )
    # One key column per group, whatever the grouping columns: replicate
    # aggregation keys on (group, b).  A struct keeps the key exact without
    # numbering groups, which would need a window over all groups.
    stats = stats.withColumn("_g", F.struct(*[F.col(c) for c in group_cols]))
    cx = F.col("_x") - F.col("_mx")
    # One stats row per metric and window size.  Spark takes an aggregate for as
    # large as its input, and would rather send all pairs through the driver.
    centred = p.join(F.broadcast(stats), list(group_cols)).select(
        *group_cols, *keys, "_g", "_m", cx.alias("_x"), (cx * cx).alias("_xx"),
        *[
            c
            for i in range(len(ys))
            for c in (
                (F.col(f"_y{i}") - F.col(f"_my{i}")).alias(f"_y{i}"),
                ((F.col(f"_y{i}") - F.col(f"_my{i}")) ** 2).alias(f"_yy{i}"),
                (cx * (F.col(f"_y{i}") - F.col(f"_my{i}"))).alias(f"_xy{i}"),
            )
        ],
    )
    return centred, stats


def index_pairs(pairs: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]) -> DataFrame:
    """Add ``_i``: the 0-based rank of a pair within its group by ``order_cols``.

    Ranking runs in two levels so that no window partition holds a whole
    group: pairs are counted per (group, first ordering key), running
    offsets come from that small table, and each pair is ranked only among
    pairs sharing its first key.  ``order_cols`` must identify a pair
    within its group.
    """
    coarse, rest = order_cols[0], list(order_cols[1:]) or [order_cols[0]]
    blocks = pairs.groupBy(*group_cols, coarse).agg(F.count(F.lit(1)).alias("_block"))
    before = Window.partitionBy(*group_cols).orderBy(coarse).rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(*group_cols, coarse, F.coalesce(F.sum("_block").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*group_cols, coarse).orderBy(*rest)
    return (
        pairs.join(offsets, [*group_cols, coarse])
        .withColumn("_i", F.col("_offset") + F.row_number().over(within) - 1)
        .drop("_offset")
    )


def draw_weights(sizes: DataFrame, replicates: int, seed: int, partitions: int) -> DataFrame:
    """(_m, _b, _i, _w): how often replicate b draws index i from m pairs."""
    reps = sizes.select("_m", F.explode(F.sequence(F.lit(0), F.lit(replicates - 1))).alias("_b"))
    # Spread the replicates before generating draws so that draw generation
    # runs on every core even when there is a single group size.
    draws = reps.repartition(partitions, "_m", "_b").select(
        "_m", "_b", F.explode(F.sequence(F.lit(0), F.col("_m") - 1)).alias("_j")
    )
    picked = F.pmod(F.xxhash64(F.lit(seed), F.col("_b"), F.col("_j")), F.col("_m"))
    return draws.groupBy("_m", "_b", picked.alias("_i")).agg(F.count(F.lit(1)).cast("double").alias("_w"))


SEQUENCE_BLOCK = 1 << 16


def _sequence_blocks(sizes: DataFrame, replicates: int, block: int, partitions: int) -> DataFrame:
    """(_m, _k, _need, _total, _blk): blocks of raw generator outputs per group size.

    ``_k`` draws per replicate are taken from ``[0, _m)``; ``_need`` accepted
    draws are wanted, and ``_total`` raw outputs are generated, leaving room
    for rejected ones well beyond their expected count.  Running short is
    checked later and fails the job rather than returning wrong draws.
    """
    need = F.col("_k").cast("long") * F.lit(replicates)
    share = F.pmod(F.lit(lcg.TWO_31), F.col("_m")) / F.lit(float(lcg.TWO_31))
    power_of_two = F.col("_m").bitwiseAND(F.col("_m") - 1) == 0
    expected = F.when(power_of_two, F.lit(0.0)).otherwise(need * share / (F.lit(1.0) - share))
    slack = F.ceil(expected * 1.5 + F.sqrt(expected) * 10 + 64)
    sized = sizes.select("_m", "_k", need.alias("_need")).withColumn("_total", F.col("_need") + slack)
    nblocks = F.ceil(F.col("_total") / F.lit(block)).cast("long")
    return (
        sized.withColumn("_blk", F.explode(F.sequence(F.lit(0).cast("long"), nblocks - 1)))
        .repartition(partitions, "_m", "_blk")
    )


def _block_rejections(seed: int, block: int):
    def run(batches):
        for pdf in batches:
            counts = []
            for m, total, blk in zip(pdf["_m"], pdf["_total"], pdf["_blk"]):
                start = int(blk) * block
                bits = lcg.next31_block(seed, start, min(block, int(total) - start))
                counts.append(int(lcg.bounded(bits, int(m))[1].sum()))
            yield pdf.assign(_rej=pd.Series(counts, dtype="int64", index=pdf.index))
    return run


def _accepted(seed: int, start: int, count: int, bound: int) -> np.ndarray:
    values, rejected = lcg.bounded(lcg.next31_block(seed, start, count), bound)
    return values[~rejected]


def _block_draws(seed: int, block: int):
    """Draw counts of the replicates that begin in each block.

    The last of them is drawn to its end, beyond the block, so that every
    replicate is counted whole in one place.
    """
    def run(batches):
        for pdf in batches:
            for m, k, need, total, blk, rej, first in pdf[["_m", "_k", "_need", "_total", "_blk", "_rej", "_first"]].itertuples(index=False):
                start = blk * block
                size = min(block, total - start)
                begin = -(-first // k) * k
                end = min(-(-(first + size - rej) // k) * k, need)
                if begin >= end:
                    continue
                parts = [_accepted(seed, start, size, m)]
                start, missing = start + size, end - first - len(parts[0])
                while missing > 0:
                    size = min(block, missing)
                    parts.append(_accepted(seed, start, size, m))
                    start, missing = start + size, missing - len(parts[-1])
                pick = np.concatenate(parts)[begin - first:end - first]
                rep = np.arange(begin, end, dtype=np.int64) // k
                pairs, counts = np.unique(np.stack([rep, pick]), axis=1, return_counts=True)
                yield pd.DataFrame({
                    "_m": np.full(pairs.shape[1], m, dtype=np.int64),
                    "_b": pairs[0].astype(np.int64),
                    "_i": pairs[1].astype(np.int64),
                    "_w": counts.astype(np.float64),
                })
    return run


def sequence_draws(sizes: DataFrame, replicates: int, seed: int, partitions: int,
                   block: int = SEQUENCE_BLOCK) -> DataFrame:
    """(_m, _b, _i, _w) from the seeded ``java.util.Random`` sequence.

    ``sizes`` holds ``_m`` (picks come from ``[0, _m)``) and ``_k`` (picks
    per replicate).  Every group size replays the sequence from ``seed``.
    """
    blocks = _sequence_blocks(sizes, replicates, block, partitions)
    counted = blocks.mapInPandas(
        _block_rejections(seed, block),
        "_m long, _k long, _need long, _total long, _blk long, _rej long",
    )
    before = Window.partitionBy("_m").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("_m")
    accepted = F.col("_total") - F.sum("_rej").over(whole)
    located = counted.select(
        "_m", "_k", "_need", "_total", "_blk", "_rej",
        (F.col("_blk") * block - F.coalesce(F.sum("_rej").over(before), F.lit(0))).alias("_first"),
        F.when(accepted >= F.col("_need"), F.lit(True))
        .otherwise(F.raise_error(F.lit("seeded draw sequence ran short of accepted outputs")))
        .alias("_enough"),
    ).where(F.col("_enough")).drop("_enough").repartition(partitions, "_m", "_blk")
    return located.mapInPandas(_block_draws(seed, block), "_m long, _b long, _i long, _w double")


def _replicate_moments(weighted: DataFrame, n_y: int, w: Column) -> DataFrame:
    """Weighted sums per (group id, replicate).  Squares and cross products
    were computed once per pair, before the expansion to replicates."""
    aggs = [
        F.count(F.lit(1)).alias("_nd"),
        F.sum(w).alias("_sw"),
        F.sum(w * F.col("_x")).alias("_sx"),
        F.sum(w * F.col("_xx")).alias("_sxx"),
    ]
    for i in range(n_y):
        aggs += [
            F.sum(w * F.col(f"_y{i}")).alias(f"_sy{i}"),
            F.sum(w * F.col(f"_yy{i}")).alias(f"_syy{i}"),
            F.sum(w * F.col(f"_xy{i}")).alias(f"_sxy{i}"),
        ]
    return weighted.groupBy("_g", "_b").agg(*aggs)


# A replicate whose weighted variance is below this share of its weighted
# second moment is treated as having zero variance (all drawn values equal,
# up to rounding of the sums).
ZERO_VARIANCE = 1e-12


def _replicate_r(moments: DataFrame, n_y: int, min_points: Column) -> DataFrame:
    sw = F.col("_sw")
    mx = F.col("_sx") / sw
    exx = F.col("_sxx") / sw
    vx = exx - mx * mx
    rs = []
    for i in range(n_y):
        my = F.col(f"_sy{i}") / sw
        eyy = F.col(f"_syy{i}") / sw
        vy = eyy - my * my
        cov = F.col(f"_sxy{i}") / sw - mx * my
        defined = min_points & (vx > ZERO_VARIANCE * exx) & (vy > ZERO_VARIANCE * eyy)
        r = F.least(F.greatest(F.try_divide(cov, F.sqrt(vx * vy)), F.lit(-1.0)), F.lit(1.0))
        rs.append(F.when(defined, r).alias(f"_r{i}"))
    return moments.select("_g", "_b", *rs)


def _summarise(reps: DataFrame, names: Sequence[str]) -> DataFrame:
    aggs = []
    for i in range(len(names)):
        aggs += [
            F.avg(f"_r{i}").alias(f"_mean{i}"),
            F.array_sort(F.collect_list(f"_r{i}")).alias(f"_sorted{i}"),
        ]
    s = reps.groupBy("_g").agg(*aggs)
    out = []
    for i, name in enumerate(names):
        k = F.size(F.col(f"_sorted{i}"))
        lo, hi = (order_statistic(F.col(f"_sorted{i}"), q) for q in (LOWER_Q, UPPER_Q))
        out += [
            F.col(f"_mean{i}").alias(f"{name}boot_mean"),
            F.when(k > 0, lo).alias(f"{name}ci_lower"),
            F.when(k > 0, hi).alias(f"{name}ci_upper"),
            k.cast("long").alias(f"{name}replicates"),
        ]
    return s.select("_g", *out)


def _prefixes(ys: Sequence[str]) -> list[str]:
    return [""] if len(ys) == 1 else [f"{y}_" for y in ys]


def replicate_correlations(
    pairs: DataFrame, group_cols: Sequence[str], x: str, ys: Sequence[str], order_cols: Sequence[str],
    replicates: int = DEFAULT_REPLICATES, seed: int = DEFAULT_SEED, draws: str = "hash",
) -> tuple[DataFrame, DataFrame]:
    """What ``bootstrap_pearson`` sums up: per group its columns, ``_g``, size
    ``_m`` and exact ``_r0``, ``_r1``, ... for each y; and per group ``_g`` and
    replicate the same correlations, all from one set of draws."""
    centred, stats = _centred(pairs, group_cols, x, ys, order_cols)
    indexed = index_pairs(centred, group_cols, order_cols)
    parts = _partitions(pairs)
    sizes = stats.select("_m").distinct()
    if draws == "sequence":
        weights = sequence_draws(sizes.withColumn("_k", F.col("_m")), replicates, seed, parts)
        enough = F.col("_sw") >= MIN_PAIRS
    else:
        weights = draw_weights(sizes, replicates, seed, parts)
        enough = F.col("_nd") >= MIN_PAIRS
    values = ["_x", "_xx", *[f"_{k}{i}" for i in range(len(ys)) for k in ("y", "yy", "xy")]]
    slim = indexed.select("_g", "_m", "_i", *values).repartition(parts, "_m", "_i")
    # There are about pairs x replicates weights, generated from a few sizes.  Spark
    # estimates them by those sizes and would broadcast them through the driver.
    weighted = slim.join(weights.hint("merge"), ["_m", "_i"])
    return stats, _replicate_r(_replicate_moments(weighted, len(ys), F.col("_w")), len(ys), enough)


def order_statistic(values: Column, share: float) -> Column:
    """The value at ``floor(share * k)``, from 0, of k sorted values."""
    return F.try_element_at(values, (F.floor(F.size(values) * share) + 1).cast("int"))


def bootstrap_pearson(
    pairs: DataFrame,
    group_cols: Sequence[str],
    x: str,
    ys: Sequence[str] | str,
    order_cols: Sequence[str],
    replicates: int = DEFAULT_REPLICATES,
    seed: int = DEFAULT_SEED,
    draws: str = "hash",
) -> DataFrame:
    """Multinomial bootstrap of Pearson r(x, y) per group, for one or more y.

    Returns one row per group having complete pairs: ``pairs`` plus, for
    each y (prefixed ``<y>_`` when several are given), the exact ``r_point``
    of the sample, ``boot_mean``, ``ci_lower``, ``ci_upper`` and
    ``replicates`` (kept replicates).  All y columns share the same draws.

    ``draws="hash"`` picks pairs by hashing (seed, replicate, draw);
    ``draws="sequence"`` replays a ``java.util.Random(seed)`` per group, so
    pair ``order_cols`` order and the seed fix every pick, and a replicate
    counts as soon as it has three picks (distinct or not) and non-zero
    variance, as a plain loop over the drawn sample would judge it.
    """
    if draws not in ("hash", "sequence"):
        raise ValueError(f"unknown draws: {draws}")
    ys = [ys] if isinstance(ys, str) else list(ys)
    stats, reps = replicate_correlations(pairs, group_cols, x, ys, order_cols, replicates, seed, draws)
    names = _prefixes(ys)
    summary = _summarise(reps, names)
    exact = stats.select(
        "_g", *group_cols, F.col("_m").alias("pairs"),
        *[F.col(f"_r{i}").alias(f"{name}r_point") for i, name in enumerate(names)],
    )
    return exact.join(summary, "_g", "left").drop("_g")


# Poisson(1) cumulative probabilities P(W <= k) for k = 0.. until they reach 1
# in double precision; a uniform draw maps to the first k whose value exceeds it.
def _poisson1_cdf() -> list[float]:
    cdf, term, total, k = [], math.exp(-1.0), 0.0, 0
    while total < 1.0 - 1e-16 and k < 30:
        total += term
        cdf.append(total)
        k += 1
        term /= k
    return cdf


def poisson_weight(u: Column) -> Column:
    """Poisson(1) variate from a uniform(0, 1) column by inverse CDF."""
    cdf = _poisson1_cdf()
    expr = F.when(u < cdf[0], F.lit(0))
    for k, c in enumerate(cdf[1:], start=1):
        expr = expr.when(u < c, F.lit(k))
    return expr.otherwise(F.lit(len(cdf)))


def hash_uniform(*cols: Column) -> Column:
    """Uniform(0, 1) value from the 53 low bits of xxhash64 of the columns."""
    bits = F.xxhash64(*cols).bitwiseAND(F.lit((1 << 53) - 1))
    return bits.cast("double") / float(1 << 53)


def poisson_bootstrap_pearson(
    pairs: DataFrame,
    group_cols: Sequence[str],
    x: str,
    y: str,
    key_cols: Sequence[str],
    replicates: int = DEFAULT_REPLICATES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Weight-based bootstrap: each pair gets an independent Poisson(1)
    weight per replicate, drawn from a hash of (seed, replicate, pair keys).

    Replicates with total weight below three or zero weighted variance are
    dropped.  Returns pairs, boot_mean, ci_lower, ci_upper, replicates.
    """
    centred, stats = _centred(pairs, group_cols, x, [y], key_cols)
    spread = centred.repartition(_partitions(pairs), *group_cols, *key_cols)
    reps = spread.withColumn("_b", F.explode(F.sequence(F.lit(0), F.lit(replicates - 1))))
    u = hash_uniform(F.lit(seed), F.col("_b"), *[F.col(k) for k in key_cols])
    weighted = reps.withColumn("_w", poisson_weight(u).cast("double")).where(F.col("_w") > 0)
    moments = _replicate_moments(weighted, 1, F.col("_w"))
    r = _replicate_r(moments, 1, F.col("_sw") >= MIN_PAIRS)
    summary = _summarise(r, [""])
    exact = stats.select("_g", *group_cols, F.col("_m").alias("pairs"))
    return exact.join(summary, "_g", "left").drop("_g")
