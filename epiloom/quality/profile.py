"""Column profiling: null counts, exact distinct counts and maximum string length."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    get,
    isnull,
    least,
    lit,
    stack,
    when,
    zeroifnull,
)

from epiloom.sources.feeds import read_feed
from epiloom.sources.schemas import MAIN_FEEDS


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one profile row per column of each table, including empty tables.

    Each table is scanned once and unpivoted, with one value column per data type. Partial
    aggregation means that a frequent value shuffles only one row per task.
    """
    columns = [(table, *column) for table, df in tables.items() for column in df.dtypes]
    spark = next(iter(tables.values())).sparkSession
    value_stats = spark.range(len(columns), numPartitions=1).select(
        col("id").cast("int")
    )
    for table, df in tables.items():
        types = sorted({"string", *dict(df.dtypes).values()})
        value_cols = [f"slot_{i}" for i in range(len(types))]
        stack_args = []
        for name, col_type in df.dtypes:
            stack_args.append(lit(columns.index((table, name, col_type))))
            stack_args += [
                df[name] if dtype == col_type else lit(None).cast(dtype)
                for dtype in types
            ]
        unpivoted = df.select(
            stack(lit(len(df.columns)), *stack_args).alias("id", *value_cols)
        )
        is_null = least(*map(isnull, value_cols), lit(True)).alias("is_null")
        length = F.length(value_cols[types.index("string")]).alias("length")
        table_stats = (
            unpivoted.groupBy("id", *value_cols)
            .count()
            .select("id", "count", is_null, length)
        )
        value_stats = value_stats.unionByName(table_stats, allowMissingColumns=True)

    table_names, column_names, _ = (lit(list(labels)) for labels in zip(*columns))
    profiles = value_stats.groupBy("id").agg(
        get(table_names, "id").alias("table_name"),
        get(column_names, "id").alias("column_name"),
        zeroifnull(F.sum("count")).alias("row_count"),
        zeroifnull(F.sum(when(col("is_null"), col("count")))).alias("null_count"),
        count_if(~col("is_null")).alias("distinct_count"),
        F.max("length").alias("max_length"),
    )
    return profiles.drop("id")


def feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the three raw feeds."""
    return profile_columns(
        {feed: read_feed(spark, data_dir, feed) for feed in MAIN_FEEDS}
    )
