"""Jobs that run each corpus operator on full tables in a data directory, with production settings.

The operators return texts, spans, token ids and files. These jobs summarize that output as
per-document counts and digests, so that two runs or two implementations can be compared.
"""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    timestamp_seconds,
    trim,
    unix_timestamp,
)

from epiloom.llm import (
    packing,
    personal_data,
    quality_rules,
    secret_scan,
    sentence_pieces,
    warc,
)
from epiloom.llm.documents import WHITESPACE_CHARS, read_table, text_or_empty
from epiloom.llm.near_dedup import flag_near_duplicates
from epiloom.llm.shingles import SimilarityConfig
from epiloom.llm.spans import RegexRule, listing, filter_by_kind
from epiloom.llm.substring_dedup import remove_duplicate_substrings
from epiloom.llm.top_k import quantize_vectors, top_k_inner_products
from epiloom.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from epiloom.operators.reuse import materialize
from epiloom.session import new_temp_path

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
PACKING_TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
TOXICITY_THRESHOLD = 0.5


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document with SentencePiece, and hash the ids and decoded text."""
    model_path = _resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir)
    ids = col("pieces.ids")
    return sentence_pieces.round_trip(
        _read_documents(spark, data_dir), model_path
    ).select(
        "doc_id",
        size(ids).cast("long").alias("n_tokens"),
        sha2(concat_ws(",", ids.cast("array<string>")), 256).alias("ids_sha256"),
        sha2("pieces.decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 20-word windows and hash the whitespace-normalized remaining text."""
    whitespace_pattern = rf"[{WHITESPACE_CHARS}]{{2,}}|[\x09-\x0D]"
    normalized_text = trim(regexp_replace(text_or_empty(), whitespace_pattern, " "))
    return remove_duplicate_substrings(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def archive_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC with the current timestamp and read them via the merged index."""
    output_dir = output or new_temp_path(spark, "warc")
    now = spark.range(1).select(unix_timestamp()).first()[0]
    pages = read_table(spark, data_dir, "pages")
    index = warc.write_archives(pages, output_dir, timestamp_seconds(lit(now)))
    return warc.read_captures(index, output_dir).select(
        "page_id",
        length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "refers_to",
        "url_key",
    )


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours of every 50th embedding by quantized inner product."""
    vectors = quantize_vectors(
        read_table(spark, data_dir, "embeddings"), "vec_id", "embedding", scale=256
    )
    matches = top_k_inner_products(vectors.filter(col("id") % 50 == 0), vectors, k=5)
    return matches.withColumnRenamed("id", "vec_id")


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2048-token sequences and return each chunk's placement."""
    docs = _read_documents(spark, data_dir)
    return packing.pack_best_fit(
        build_token_chunks(docs, tokenizer_dir).drop("ids"),
        packing.compute_num_shards(docs),
    )


def build_token_chunks(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into chunks for packing, each with its token ids and a checksum."""
    tokenizer_path = _resolve_tokenizer_path(PACKING_TOKENIZER_FILE, tokenizer_dir)
    chunks = packing.tokenize_and_chunk(
        docs, tokenizer_path, END_OF_DOCUMENT_ID, by_word=True
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select("doc_id", "start", "length", checksum, "doc_tokens", "ids")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count PII matches per document and list their spans, including terms that disclose PII."""
    redacted = personal_data.redact_pii(_read_documents(spark, data_dir))
    return _build_span_report(redacted, personal_data.BASE_RULES)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality signals and apply the calibrated cutoff for its source."""
    signals = materialize(
        quality_rules.measure(read_table(spark, data_dir, "documents"))
    )
    cutoffs = quality_rules.calibrate_cutoffs(
        signals, read_table(spark, data_dir, "labels")
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    result_cols = ["base_failed", "kept", "severity", "cutoff", "worst_rule"]
    return quality_rules.apply_quality_cutoffs(signals, cutoffs).select(
        "doc_id", *count_cols, *result_cols
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count credentials per document and list their spans, including random-looking tokens."""
    docs = _read_documents(spark, data_dir)
    model = secret_scan.fit_randomness_model(secret_scan.build_training_samples(docs))
    return _build_span_report(
        secret_scan.scan_secrets(docs, model), secret_scan.BASE_RULES
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a model trained without the 20% holdout set."""
    docs = _read_documents(spark, data_dir)
    scored = score_toxicity(docs, train_toxicity_model(docs, data_dir))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", _is_holdout().alias("held_out"), "score", predicted)


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the labels in `data_dir`, excluding the 20% evaluation holdout."""
    return fit_toxicity(
        docs, read_table(docs.sparkSession, data_dir, "labels").filter(~_is_holdout())
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingle sets have a Jaccard similarity of at least 0.85."""
    config = SimilarityConfig(shingle_words=3, threshold=0.85)
    return flag_near_duplicates(_read_documents(spark, data_dir), config).drop("text")


def _is_holdout() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _resolve_tokenizer_path(name: str, folder: str | None) -> str:
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise ValueError("name the folder of tokenizer files, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def _build_span_report(
    scanned: DataFrame, base_rules: Sequence[RegexRule]
) -> DataFrame:
    spans = col("spans")
    kinds = [rule.kind for rule in base_rules]
    return scanned.select(
        "doc_id",
        *(
            size(filter_by_kind(spans, kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(listing(filter_by_kind(spans, *kinds)), 256).alias("base_sha256"),
        listing(spans).alias("spans"),
    )
