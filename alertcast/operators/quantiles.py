"""Exact and approximate order statistics per group without sorting whole groups.

The exact form takes the service's nearest-rank rule: for ``n`` sorted values
the q-th percentile is the element at zero-based index ``round(q/100 * (n-1))``
with ties rounded to even. It runs in two passes so that no task sorts a whole
group: a fine log-scale histogram per group locates the bin holding each
target rank, then only the rows of those bins are counted per distinct value
and scanned cumulatively.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BINS_PER_UNIT_LOG = 2000.0


def _value_bin(v: Column) -> Column:
    """Monotone bin of a value: fine log-scale for positives, one bin for the rest."""
    return F.when(v > 0, F.floor(F.log(v) * F.lit(_BINS_PER_UNIT_LOG))).otherwise(F.lit(-(2**62))).cast("bigint")


def _quantile_name(q: float) -> str:
    return f"p{q:g}".replace(".", "_")


def nearest_rank_quantiles(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    qs: Sequence[float] = (50, 95, 99),
    names: Sequence[str] | None = None,
) -> DataFrame:
    """``groups + [n] + one column per q`` with the exact nearest-rank percentiles.

    Only non-null values count. Groups appear only when they have a value.
    """
    groups = list(groups)
    names = list(names) if names else [_quantile_name(q) for q in qs]
    v = F.col(value)
    vals = df.select(*groups, v.alias("_v")).where(F.col("_v").isNotNull()).withColumn("_bin", _value_bin(F.col("_v")))
    bins = vals.groupBy(*groups, "_bin").agg(F.count("*").alias("_c"))
    wb = Window.partitionBy(*groups).orderBy("_bin")
    whole = Window.partitionBy(*groups)
    bins = bins.withColumns(
        {"_cum": F.sum("_c").over(wb.rowsBetween(Window.unboundedPreceding, 0)), "_n": F.sum("_c").over(whole)}
    ).withColumn("_before", F.col("_cum") - F.col("_c"))
    # Zero-based target index per requested q.
    targets = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(i).alias("qi"),
                    F.bround(F.lit(q / 100.0) * (F.col("_n") - 1).cast("double"), 0).cast("bigint").alias("k"),
                )
                for i, q in enumerate(qs)
            ]
        )
    )
    hit = (
        bins.withColumn("_t", targets)
        .where((F.col("_t.k") >= F.col("_before")) & (F.col("_t.k") < F.col("_cum")))
        .select(*groups, "_bin", "_n", F.col("_t.qi").alias("_qi"), (F.col("_t.k") - F.col("_before")).alias("_k"))
    )
    # Second pass: only rows in the located bins, compressed per distinct value.
    sub = vals.join(hit, [*groups, "_bin"], "inner").groupBy(*groups, "_qi", "_k", "_n", "_v").agg(F.count("*").alias("_c"))
    wv = Window.partitionBy(*groups, "_qi").orderBy("_v")
    sub = sub.withColumn("_cum", F.sum("_c").over(wv.rowsBetween(Window.unboundedPreceding, 0)))
    picked = sub.where((F.col("_k") >= F.col("_cum") - F.col("_c")) & (F.col("_k") < F.col("_cum")))
    out = picked.groupBy(*groups).agg(
        F.first("_n").alias("n"),
        *[F.max(F.when(F.col("_qi") == i, F.col("_v"))).alias(name) for i, name in enumerate(names)],
    )
    return out


def approx_quantiles(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    qs: Sequence[float] = (0.5, 0.95, 0.99),
    names: Sequence[str] | None = None,
    accuracy: int = 10_000,
) -> DataFrame:
    """Greenwald-Khanna quantiles per group with rank error about ``1/accuracy``, plus exact ``n``."""
    names = list(names) if names else [_quantile_name(q * 100) for q in qs]
    v = F.col(value)
    out = df.where(v.isNotNull()).groupBy(*groups).agg(
        F.count("*").alias("n"), F.percentile_approx(v, list(qs), accuracy).alias("_q")
    )
    return out.select(*groups, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(names)])
