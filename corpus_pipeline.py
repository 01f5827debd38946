"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the data directory. All stages
except the last preserve the input columns and update `n_chars` when `text` changes. Null ids and
texts, duplicate rows and empty tables are handled as documented by each operator. Columns other
than `doc_id`, `text` and `n_chars` pass through unchanged, regardless of their names.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when, xxhash64

from epiloom.cli import main
from epiloom.llm.documents import (
    read_table,
    restore_passthrough_columns,
    nest_passthrough_columns,
)
from epiloom.llm.near_dedup import one_per_group
from epiloom.llm.packing import pack_best_fit, compute_num_shards
from epiloom.llm.queries import (
    TOXICITY_THRESHOLD,
    build_token_chunks,
    train_toxicity_model,
)
from epiloom.llm.secret_scan import (
    build_training_samples,
    fit_randomness_model,
    scan_secrets,
)
from epiloom.llm.substring_dedup import remove_duplicate_substrings
from epiloom.llm.toxicity import score_toxicity
from epiloom.operators.reuse import materialize, working_tables


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in `sf_dir`."""
    model = train_toxicity_model(docs, sf_dir)
    return _apply_operator(
        docs,
        lambda df: score_toxicity(df, model).filter(col("score") < TOXICITY_THRESHOLD),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group (5-word shingle similarity >= 0.8).

    Rows with the same id and text are deduplicated to a single row.
    """
    return _apply_operator(docs, one_per_group)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen passages of 20 or more words and drop documents this leaves empty."""
    should_keep = (col("n_removed") == 0) | (col("n_removed") < col("n_words"))
    return _apply_operator(
        docs, lambda df: remove_duplicate_substrings(df).filter(should_keep)
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and random-looking tokens without dropping any documents."""
    model = fit_randomness_model(build_training_samples(docs))
    return _apply_operator(docs, lambda df: scan_secrets(df, model))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack the chunks, with their ids, into 2048-token sequences."""
    return pack_best_fit(build_token_chunks(docs), compute_num_shards(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("secret_scan", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the input documents, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with working_tables(spark) as persist_result:
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return persist_result(final_stage(spark, docs, sf_dir))


def _apply_operator(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply an operator to `doc_id` and `text`, then restore the original columns of `docs`."""
    result = operator(
        nest_passthrough_columns(
            docs, col("doc_id"), xxhash64("text").alias("text_before")
        )
    )
    if "n_chars" not in docs.columns:
        return restore_passthrough_columns(result, docs, {})
    text_changed = xxhash64("text") != col("text_before")
    n_chars = when(text_changed, length("text")).otherwise(col("row.n_chars"))
    return restore_passthrough_columns(result, docs, {"n_chars": n_chars})


if __name__ == "__main__":
    main(functions={"run": run})
