"""Pack tokenized documents into fixed-length sequences using best-fit decreasing bin packing.

Only documents longer than the context window are split, into full-length chunks and one remainder
(Ding et al., 2024, "Fewer Truncations Improve Language Modeling"). Chunks are hash-partitioned into
shards of bounded size and each shard is packed independently, at a cost of about one partially
filled sequence per shard.
"""

import os
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    desc,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from epiloom.llm.documents import text_or_empty
from epiloom.llm.tasks import (
    binary_array,
    expand_group_indices,
    limit_batch_bytes,
    counts_to_offsets,
    broadcast_model,
)
from epiloom.llm.word_memo import WordTokenCache
from epiloom.llm.words import split_words

SEQUENCE_LENGTH = 2048
DOCUMENTS_PER_SHARD = 20_000

_CHUNK_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    window: int = SEQUENCE_LENGTH,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each text, append `eos_id`, and split it into chunks of at most `window` tokens.

    Returns `(doc_id, start, length, doc_tokens, ids)` per chunk, with `ids` as little-endian 32-bit
    integers. Set `by_word` if the tokenizer discards whitespace and encodes words independently;
    each distinct word is then tokenized only once.

    A null or empty text yields only `eos_id`. Each row is a separate document, so null and duplicate
    ids pass through unchanged. Other columns are ignored, and empty input produces empty output.
    """
    spark = docs.sparkSession
    limit_batch_bytes(spark)
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    tokenizer = broadcast_model(
        spark, _WordTokenizer if by_word else _TextTokenizer, tokenizer_json
    )

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, token_ids = tokenizer().encode(batch["text"])
            token_ids = np.insert(token_ids, offsets[1:], eos_id)
            doc_lengths = np.diff(offsets) + 1
            doc_idx, chunk_idx = expand_group_indices(-(-doc_lengths // window))
            chunk_lengths = np.minimum(
                doc_lengths[doc_idx] - chunk_idx * window, window
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "start": chunk_idx * window,
                    "length": chunk_lengths,
                    "doc_tokens": doc_lengths[doc_idx],
                    "ids": binary_array(counts_to_offsets(chunk_lengths), token_ids),
                }
            )

    texts_df = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts_df.mapInArrow(chunk_batches, _CHUNK_SCHEMA)


def compute_num_shards(
    docs: DataFrame, documents_per_shard: int = DOCUMENTS_PER_SHARD
) -> int:
    """Return a shard count that bounds the open sequences per task; a document opens at most one."""
    return docs.count() // documents_per_shard + 1


def pack_best_fit(
    chunks_df: DataFrame, shards: int, window: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Assign a `sequence_id` and `offset` to each chunk; `length` must be between 1 and `window`.

    Chunks are placed longest first, each into the fullest sequence with enough capacity. The other
    columns break ties, so the result is independent of row order. All columns are carried through
    the shuffle, except that existing `sequence_id` and `offset` columns are replaced. Sequence ids
    are unique but may have gaps.
    """
    chunks_df = chunks_df.drop("sequence_id", "offset")
    schema = (
        StructType(list(chunks_df.schema))
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    limit_batch_bytes(chunks_df.sparkSession)
    return (
        chunks_df.select(struct("*").alias("piece"))
        .withColumn("shard", pmod(xxhash64("piece"), lit(shards)))
        .repartitionById(shards, col("shard").cast("int"))
        .sortWithinPartitions("shard", desc("piece.length"), "piece")
        .mapInArrow(partial(_pack_chunks, shards=shards, window=window), schema)
    )


def assemble_sequences(
    packed_df: DataFrame, pad_id: int, window: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Concatenate packed chunks into `(sequence_id, n_tokens, starts, ids)`, padded to `window`.

    `starts` holds the chunk offsets, used to build attention masks. A sequence whose length is a
    power of two already has a regular shape and is not padded.
    """
    sequences_df = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    target_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(window)
    padded_ids = rpad(
        token_ids, (4 * target_length).cast("int"), lit(pad_id.to_bytes(4, "little"))
    )
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("starts"),
        padded_ids.alias("ids"),
    )


class SequenceCapacityTree:
    """Segment tree that indexes a shard's open sequences by remaining capacity.

    Leaf c stores c if some sequence has exactly that capacity left, and 0 otherwise. Each internal
    node stores the maximum of its children, so a single descent finds the best fit.
    """

    def __init__(self, window: int):
        self._window = window
        self._leaves = 1 << window.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._with_room: dict[int, list[int]] = {}
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place a chunk in the best-fit sequence, or a new one; return (sequence index, offset)."""
        if not 0 < length <= self._window:
            raise ValueError(f"a piece must have between 1 and {self._window} tokens")
        if self._tree[1] >= length:
            capacity = self._tightest(length)
            sequence_idx = self._with_room[capacity].pop()
            self._refresh(capacity)
        else:
            capacity = self._window
            sequence_idx = self._opened
            self._opened += 1
        if capacity > length:
            self._with_room.setdefault(capacity - length, []).append(sequence_idx)
            self._refresh(capacity - length)
        return sequence_idx, self._window - capacity

    def _tightest(self, length: int) -> int:
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._tree[2 * node] < length)
        return node - self._leaves

    def _refresh(self, capacity: int) -> None:
        tree, node = self._tree, self._leaves + capacity
        tree[node] = capacity if self._with_room[capacity] else 0
        while node := node // 2:
            tree[node] = max(tree[2 * node], tree[2 * node + 1])


def _pack_chunks(
    batches: Iterator[pa.RecordBatch], shards: int, window: int
) -> Iterator[pa.RecordBatch]:
    current_shard = capacity_tree = None
    for batch in batches:
        chunks = pa.RecordBatch.from_struct_array(batch["piece"])
        assignments = np.empty((2, batch.num_rows), np.int64)
        rows = zip(batch["shard"].to_pylist(), chunks["length"].to_pylist())
        for row_idx, (shard, length) in enumerate(rows):
            if shard != current_shard:
                current_shard = shard
                capacity_tree = SequenceCapacityTree(window)
            sequence_idx, offset = capacity_tree.place(length)
            assignments[:, row_idx] = sequence_idx * shards + shard, offset
        packed_batch = chunks.append_column("sequence_id", pa.array(assignments[0]))
        yield packed_batch.append_column("offset", pa.array(assignments[1]))


def _load_tokenizer(tokenizer_json: str) -> Tokenizer:
    # Spark already runs one task per core, so disable tokenizer parallelism by default.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _iter_token_ids(
    tokenizer: Tokenizer, at_once: int, texts: list[str]
) -> Iterator[list[int]]:
    """Yield each text's token ids, encoding in batches of `at_once` because encodings are large."""
    for start in range(0, len(texts), at_once):
        encodings = tokenizer.encode_batch_fast(
            texts[start : start + at_once], add_special_tokens=False
        )
        yield from [encoding.ids for encoding in encodings]


class _TextTokenizer:
    def __init__(self, tokenizer_json: str):
        self._ids = partial(_iter_token_ids, _load_tokenizer(tokenizer_json), 1)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        token_ids = pa.array(self._ids(texts.to_pylist()), pa.large_list(pa.int32()))
        return token_ids.offsets.to_numpy(), token_ids.values.to_numpy()


class _WordTokenizer:
    def __init__(self, tokenizer_json: str):
        self._memo = WordTokenCache(
            partial(_iter_token_ids, _load_tokenizer(tokenizer_json), 1000)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts)
        boundaries = np.append(
            np.column_stack([words.starts, words.ends]), len(words.data)
        )
        words_and_separators = binary_array(boundaries, words.data)
        return self._memo.encode(
            words_and_separators.take(2 * np.arange(len(words.starts))), words.first
        )
