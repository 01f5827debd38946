"""Shared helpers for document DataFrames with `doc_id` and `text` columns."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

# Word delimiters, for use inside a regex character class.
WHITESPACE_CHARS = r"\x20\x09-\x0D"

# Sentinel for null ids, so that they sort last.
MAX_DOC_ID = 2**63 - 1

DOCUMENT_KEYS = ["id", "variant"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the `text` column as a string, with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def sample_distinct_keys(
    df: DataFrame, key: str, sample_size: int, *aggregates: Column
) -> DataFrame:
    """Sample up to `sample_size` distinct keys by hash, with optional per-key aggregates.

    Rows are prefiltered because a limit alone would collect `sample_size` rows from every task.
    """
    key_hash = xxhash64(key)
    sampled_df = df.filter(pmod(key_hash, lit(max(df.count(), 1))) < 2 * sample_size)
    keys_df = (
        sampled_df.groupBy(key).agg(*aggregates)
        if aggregates
        else sampled_df.select(key).distinct()
    )
    return keys_df.orderBy(key_hash).limit(sample_size)


def nest_passthrough_columns(docs: DataFrame, *working_cols: Column) -> DataFrame:
    """Select `working_cols` and `text`, nesting the other columns in `row` to avoid name clashes."""
    passthrough_cols = [
        _quote_identifier(name) for name in docs.columns if name != "text"
    ]
    text = col("text").cast("string")
    return docs.select(
        *working_cols, text.alias("text"), struct(*passthrough_cols).alias("row")
    )


def restore_passthrough_columns(
    nested_df: DataFrame, docs: DataFrame, result_cols: Mapping[str, Column]
) -> DataFrame:
    """Restore the columns of `docs` and add `result_cols`, replacing columns of the same name."""
    columns = {
        name.lower(): col(
            name if name == "text" else f"row.{_quote_identifier(name)}"
        ).alias(name)
        for name in docs.columns
    }
    columns |= {name: column.alias(name) for name, column in result_cols.items()}
    return nested_df.select(*columns.values())


class Corpus(NamedTuple):
    """Documents keyed by `(id, variant)`, with nested passthrough columns and corpus statistics."""

    rows: DataFrame
    text_bytes: int
    unique_ids: bool

    def once_each(self, df: DataFrame) -> DataFrame:
        """Deduplicate this corpus's rows, or a DataFrame derived from them, by document key."""
        return df if self.unique_ids else df.dropDuplicates(DOCUMENT_KEYS)


def assign_document_keys(docs: DataFrame) -> Corpus:
    """Assign each document an `(id, variant)` key, used for ordering and for joining results back.

    Null ids sort last. Different texts with the same id are distinguished and ordered by the text
    hash in `variant`; rows with the same id and text share a key. If all ids are unique, `variant`
    is zero to avoid shuffle overhead.
    """
    doc_id = coalesce(col("doc_id").cast("long"), lit(MAX_DOC_ID))
    id_stats_df = docs.groupBy(doc_id.alias("id")).agg(
        count("*").alias("rows"), F.sum(octet_length(text_or_empty())).alias("bytes")
    )
    max_rows_per_id, text_bytes = id_stats_df.agg(F.max("rows"), F.sum("bytes")).first()
    variant = lit(0).cast("long") if max_rows_per_id == 1 else xxhash64(text_or_empty())
    keyed_df = nest_passthrough_columns(
        docs, doc_id.alias("id"), variant.alias("variant")
    )
    return Corpus(keyed_df, text_bytes or 0, max_rows_per_id == 1)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
