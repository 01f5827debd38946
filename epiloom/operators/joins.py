"""Null-safe joins, and salted joins for skewed keys."""

from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

# Maximum number of keys to salt. No key outside the top 1000 can exceed 1/1000 of the rows.
MAX_HOT_KEYS = 1000

# Minimum rows per salt bucket, and maximum salt buckets per key.
ROWS_PER_SALT_BUCKET = 200
MAX_SALT_BUCKETS = 4096


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    by: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting the left side's most frequent keys.

    A hot key's left rows are assigned to salt buckets by a hash of the `by` columns, and its right
    rows are replicated to every bucket. The hashes of up to `MAX_HOT_KEYS` hot keys are collected
    eagerly and embedded in the plan as literals. This requires an extra scan of the left side's
    keys, unless `counts` already provides the keys with their `count`.
    """
    counts = left.groupBy(*keys).count() if counts is None else counts
    hash_col = _key_hash(left, keys)
    frequent_keys = counts.filter(col("count") >= 2 * ROWS_PER_SALT_BUCKET).select(
        hash_col, "count"
    )
    hot_keys = frequent_keys.orderBy(desc("count")).take(MAX_HOT_KEYS)
    salted_left, salted_right = _add_salt(
        left, right, hash_col, hot_keys, xxhash64(*by)
    )
    return salted_left.join(salted_right, [*keys, "_slice"], how).drop("_slice")


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join in which null keys match each other.

    If the join shuffles at all, both sides read directly from a shuffle, even when the right side
    was just grouped by the same keys. Spark's skew join optimization needs this plan shape to
    split a hot key on the left side across tasks.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def salted_null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run `null_safe_join` with the left side's hot keys salted, regardless of Spark's skew handling.

    Designed for feeds, whose keys are nearly all distinct. An exact count would shuffle every key,
    so hot keys are detected eagerly with a fixed-size frequent-items sketch. Rows are salted by
    input partition id, so even exact duplicates stay as distributed as they were on read, and a
    retried task assigns the same salts.
    """
    hash_col = _key_hash(left, keys)
    sketch_size = lit(MAX_HOT_KEYS)
    estimates = left.select(
        call_function("approx_top_k", hash_col, sketch_size, sketch_size)
    ).first()[0]
    hot_keys = [
        (key_hash, count)
        for key_hash, count in estimates
        if count >= 2 * ROWS_PER_SALT_BUCKET
    ]
    salted_left, salted_right = _add_salt(
        left, right, hash_col, hot_keys, spark_partition_id()
    )
    return null_safe_join(salted_left, salted_right, [*keys, "_slice"], how).drop(
        "_slice"
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to every row.

    A window would process a whole group in one task. This uses partial aggregation and joins the
    result back with large groups salted, at the cost of scanning `df` three times.
    """
    return salted_null_safe_join(df, df.groupBy(*keys).agg(*aggregates), keys)


def _key_hash(left: DataFrame, keys: Sequence[str]) -> Column:
    return xxhash64(*(col(name).cast(left.schema[name].dataType) for name in keys))


def _add_salt(
    left: DataFrame,
    right: DataFrame,
    hash_col: Column,
    hot_keys: Iterable[tuple[int, int]],
    salt_source: Column,
) -> tuple[DataFrame, DataFrame]:
    """Add the salt column `_slice`: bucket left rows by `salt_source` and replicate right rows.

    `hot_keys` holds pairs of `hash_col` value and row count. Other keys have a single bucket.
    """
    # Round bucket counts down to powers of two so that each row needs only a few set lookups.
    hashes_by_bucket_count = defaultdict(list)
    for key_hash, count in hot_keys:
        bucket_count = 2 ** ((count // ROWS_PER_SALT_BUCKET).bit_length() - 1)
        hashes_by_bucket_count[min(bucket_count, MAX_SALT_BUCKETS)].append(
            f"{key_hash}L"
        )
    bucket_count_col = lit(1)
    for bucket_count, hashes in hashes_by_bucket_count.items():
        bucket_count_col = when(
            expr(f"_key_hash IN ({', '.join(hashes)})"), bucket_count
        ).otherwise(bucket_count_col)

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.withColumn("_key_hash", hash_col)
            .withColumn("_slice", salt)
            .drop("_key_hash")
        )

    salted_left = with_salt(left, pmod(salt_source, bucket_count_col).cast("int"))
    return salted_left, with_salt(
        right, explode(sequence(lit(0), bucket_count_col - 1))
    )
