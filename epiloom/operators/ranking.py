"""Per-group ranking and sampling without shuffling a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    lit,
    row_number,
    shiftright,
    struct,
    to_json,
    xxhash64,
)

from epiloom.operators.joins import null_safe_join

# Each stratum is split into 2**14 hash ranges that are ranked independently.
_RANGE_BITS = 14


def group_by_with_hash(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group by a leading `_hash` of the keys, then the keys, for struct or string aggregates.

    Spark uses sort-based aggregation for these types. Place names share long prefixes, whereas
    the hash resolves nearly every comparison immediately.
    """
    return df.groupBy(xxhash64(*keys).alias("_hash"), *keys)


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the keys and `order_by` columns of each key's maximum row. Nulls sort lowest.

    Every task keeps one candidate per key before the shuffle. Any extra `aggregates` are computed
    over all of the key's rows in the same pass.
    """
    aggregated = group_by_with_hash(df, keys).agg(
        F.max(struct(*order_by)).alias("_best"), *aggregates
    )
    return aggregated.select(*keys, "_best.*", *aggregated.columns[len(keys) + 2 :])


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1 in `rank_col`.

    For limits up to `spark.sql.optimizer.windowGroupLimitThreshold`, each task applies the limit
    locally before the shuffle.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col(rank_col) <= limit)


def stratified_sample(
    df: DataFrame, stratum_col: str, one_in: int, seed: int
) -> DataFrame:
    """Sample exactly ceil(n / one_in) of each stratum's n distinct rows, and add their `weight`.

    The rows with the smallest seeded hashes are selected, so the sample depends only on the seed
    and the data. Row counts per hash range give each range its rank offset. The ranges are then
    ranked independently, and those entirely past the quota are never sorted.
    """
    if one_in < 1:
        raise ValueError("one_in must be at least 1")
    # JSON distinguishes a null from an empty string and from a value in an adjacent column.
    row_hash = xxhash64(lit(seed), to_json(struct(*df.columns)))
    hashed = df.withColumns(
        {"_ticket": row_hash, "_range": shiftright(row_hash, 64 - _RANGE_BITS)}
    )

    stratum_window = Window.partitionBy(stratum_col)
    stratum_size = F.sum("count").over(stratum_window)
    ranges = (
        hashed.groupBy(stratum_col, "_range")
        .count()
        .withColumn(
            "_before",
            F.sum("count").over(stratum_window.orderBy("_range")) - col("count"),
        )
        .withColumns({"_size": stratum_size, "_quota": ceil(stratum_size / one_in)})
        .filter(col("_before") < col("_quota"))
    )
    range_window = Window.partitionBy(stratum_col, "_range").orderBy(
        "_ticket", *df.columns
    )
    return (
        null_safe_join(hashed, ranges, [stratum_col, "_range"])
        .withColumn("_rank", col("_before") + row_number().over(range_window))
        .filter(col("_rank") <= col("_quota"))
        .select(*df.columns, (col("_size") / col("_quota")).alias("weight"))
    )
