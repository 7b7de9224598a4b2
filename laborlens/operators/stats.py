"""Statistics helpers that stay distributed when one group is very large."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laborlens.workspace import ensure_checkpoint_dir


# Buckets used to spread a one-row value over a large frame (see with_scalar).
SCALAR_SPREAD = 256


def with_scalar(rows: DataFrame, scalar: DataFrame, name: str, spread: int = SCALAR_SPREAD) -> DataFrame:
    """Attach the single value of a one-row DataFrame to every row of ``rows``.

    Without a join: the value's row is copied into ``spread`` buckets, every
    other row is hashed into one of them, and a window per bucket hands the
    value over.  Each bucket holds about 1/spread of the rows, so no task
    gathers the whole frame, however large it is.
    """
    value_col = scalar.columns[0]
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in rows.columns]), F.lit(spread)) if rows.columns else F.lit(0)
    tagged = rows.withColumn("_is_scalar", F.lit(False)).withColumn("_b", bucket).unionByName(
        scalar.select(F.col(value_col).alias(name))
        .withColumn("_is_scalar", F.lit(True))
        .withColumn("_b", F.explode(F.sequence(F.lit(0), F.lit(spread - 1)))),
        allowMissingColumns=True,
    )
    w = Window.partitionBy("_b")
    return (
        tagged.withColumn(name, F.max(F.when(F.col("_is_scalar"), F.col(name))).over(w))
        .filter(~F.col("_is_scalar"))
        .drop("_is_scalar", "_b")
    )


def with_totals(stats: DataFrame, key: str, totals: dict[str, str], group_cols: Sequence[str] = (), spread: int = 1) -> DataFrame:
    """Move values of each group's row whose ``key`` is null to new columns of the group's other rows.

    ``totals`` maps new columns to those they are taken from.  With ``spread > 1`` the rows are hashed into that
    many parts and the total's row is copied into each, so that a large group is never one window partition.
    """
    keys = list(group_cols)
    if spread > 1:
        part = F.array(F.pmod(F.xxhash64(key), F.lit(spread)))
        every_part = F.sequence(F.lit(0), F.lit(spread - 1))
        stats = stats.withColumn("_b", F.explode(F.when(F.col(key).isNull(), every_part).otherwise(part)))
        keys.append("_b")
    group = Window.partitionBy(*keys)
    return stats.withColumns({
        new: F.coalesce(F.max(F.when(F.col(key).isNull(), F.col(old))).over(group), F.lit(0)) for new, old in totals.items()
    }).filter(F.col(key).isNotNull()).drop("_b")


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating null keys as equal; keeps the left key columns."""
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_r_{k}")
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def value_summary(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Per group: n, mean, least, greatest and exact lower median (the lower middle value for even counts).

    Nulls are left out, and ``df`` is read once.
    No group is gathered in one task, however large:
    1. values are counted per (group, value) with map-side combining;
    2. that histogram is range-partitioned by (group, value), so a hot group's
       values spread over many ordered partitions, and checkpointed so the
       partition numbers are fixed;
    3. counts before each partition (a window over partitions x groups, small)
       plus running counts inside each partition give every value's global
       rank range, and the value covering rank ``(n + 1) // 2`` is the median.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    g = list(group_cols)
    hist = df.filter(F.col(value_col).isNotNull()).groupBy(*g, value_col).agg(F.count(F.lit(1)).alias("_c"))
    ranged = (
        hist.repartitionByRange(*[F.col(c) for c in g], F.col(value_col))
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    value = F.col(value_col).cast("double")
    sizes = ranged.groupBy(*g).agg(
        F.sum("_c").alias("n"), (F.sum(value * F.col("_c")) / F.sum("_c")).alias("mean"),
        F.min(value).alias("least"), F.max(value).alias("greatest"),
    )
    part_totals = ranged.groupBy("_part", *g).agg(F.sum("_c").alias("_pc"))
    before = Window.partitionBy(*g).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    part_totals = part_totals.withColumn("_before", F.coalesce(F.sum("_pc").over(before), F.lit(0)))
    inside = Window.partitionBy("_part", *g).orderBy(value_col).rowsBetween(Window.unboundedPreceding, 0)
    ranked = ranged.withColumn("_cum", F.sum("_c").over(inside))
    k = F.floor((F.col("n") + 1) / 2)
    return (
        join_null_safe(join_null_safe(ranked, part_totals, ["_part", *g]), sizes, g)
        .withColumn("_hi", F.col("_before") + F.col("_cum"))
        .filter((F.col("_hi") - F.col("_c") < k) & (k <= F.col("_hi")))
        .select(*g, "n", "mean", "least", "greatest", value.alias("median"))
    )


def least_squares(points: DataFrame, group_cols: Sequence[str], x: str, y: str, n_points: str,
                  sum_x: str, sum_xx: str, *more: Column) -> DataFrame:
    """Slope and intercept of y on x per group, from sums, and the aggregates ``more``.

    Points with y = 0 need not be present: the x sums (``sum_x``, ``sum_xx``)
    and the number of points ``n_points`` are given per row and cover all
    points, while y-sums only need the non-zero ones.
    """
    agg = points.groupBy(*group_cols).agg(
        F.first(n_points).alias("_k"), F.first(sum_x).alias("_sx"), F.first(sum_xx).alias("_sxx"),
        F.sum(y).alias("_sy"), F.sum(F.col(x) * F.col(y)).alias("_sxy"), *more,
    )
    k = F.col("_k").cast("double")
    denom = k * F.col("_sxx") - F.col("_sx") * F.col("_sx")
    slope = F.when((F.col("_k") > 1) & (denom != 0), (k * F.col("_sxy") - F.col("_sx") * F.col("_sy")) / denom)
    intercept = (F.col("_sy") - F.coalesce(slope, F.lit(0.0)) * F.col("_sx")) / k
    return agg.withColumns({"slope": slope, "intercept": intercept, "months": F.col("_k").cast("int")}).drop(
        "_k", "_sx", "_sxx", "_sy", "_sxy")
