"""Substring deduplication across a corpus, using a count-min sketch as a prefilter.

1. Build a sparse sketch of word-window counts for each batch of documents. Sketches are merged per
   shard of the hash space, so the merged sketch scales with the corpus and stays distributed. It
   can only overestimate, so the resulting candidates include every duplicate window.
2. Compute a 128-bit fingerprint for the candidates only and group by it. All but the first window
   in a group are duplicates. Even with 10**13 windows, the collision probability is below 10**-12.
3. Merge the duplicate windows into spans per document and remove them from the text.

A batch sends only the first occurrence of a window to that window's shard. Later occurrences are
known duplicates and are sharded by document, so frequent passages cannot skew a shard. The first
window in a group is found with a min aggregate, which benefits from map-side partial aggregation.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    get,
    lit,
    sort_array,
    struct,
    zip_with,
)

from epiloom.llm.documents import (
    DOCUMENT_KEYS,
    assign_document_keys,
    restore_passthrough_columns,
)
from epiloom.llm.spans import bind_once
from epiloom.llm.tasks import (
    expand_group_indices,
    limit_batch_bytes,
    list_array,
    counts_to_offsets,
    apply_batch_udf,
)
from epiloom.llm.words import (
    GOLDEN_GAMMA,
    Words,
    mix64,
    split_words,
    text_bytes,
    window_hashes,
)
from epiloom.operators.reuse import materialize, working_tables

WINDOW_WORDS = 20
TEXT_BYTES_PER_SHARD = 12 << 20

# A count of 0 marks a window already known to be a duplicate within its batch.
_SKETCH_SCHEMA = (
    "shard long, id array<long>, variant array<long>, start array<int>, "
    "code array<int>, count array<byte>"
)
_POSITION_COLUMNS = [*DOCUMENT_KEYS, "start"]
_POSITION_SCHEMA = "id long, variant long, start int"


def remove_duplicate_substrings(
    docs: DataFrame,
    width: int = WINDOW_WORDS,
    text_bytes_per_shard: int = TEXT_BYTES_PER_SHARD,
) -> DataFrame:
    """Remove from `text` every window of `width` words that also occurs earlier in the corpus.

    Occurrences are ordered by `doc_id`, then by start position in the input text. Adds or replaces
    the columns `n_words`, `n_removed` and `removed` (the removed spans, as word indices).
    Whitespace in the remaining text is preserved.

    No rows are dropped. Null, empty and short texts are unchanged. Null ids sort last, different
    texts with the same id are ordered by hash, and rows with the same id and text are treated as
    one document and get the same result. The shard size does not affect the result.
    """
    if width < 1:
        raise ValueError("a window needs at least one word")
    spark = docs.sparkSession
    limit_batch_bytes(spark)
    corpus = assign_document_keys(docs)
    keyed_docs = corpus.rows
    total_bytes = corpus.text_bytes
    shards = total_bytes // text_bytes_per_shard + spark.sparkContext.defaultParallelism
    texts = corpus.once_each(keyed_docs.drop("row"))

    with working_tables(spark) as materialize_result:
        candidates = _find_candidate_windows(
            texts, width, shards, cells=total_bytes // shards
        )
        candidates = materialize(
            candidates.groupBy(*DOCUMENT_KEYS).agg(
                _collect_sorted_starts().alias("starts")
            )
        )
        fingerprints = _join_by_address(texts, candidates, "inner").mapInArrow(
            partial(_fingerprint_windows, width=width),
            f"{_POSITION_SCHEMA}, high long, low long",
        )
        first_seen = fingerprints.groupBy("high", "low").agg(
            F.min(struct(*_POSITION_COLUMNS)).alias("first")
        )
        first_seen = (
            first_seen.select("first.*")
            .groupBy(*DOCUMENT_KEYS)
            .agg(_collect_sorted_starts().alias("firsts"))
        )
        duplicate_starts = array_except("starts", coalesce("firsts", array()))
        spans = bind_once(
            duplicate_starts, lambda starts: _merge_spans(starts, width)
        ).alias("spans")
        spans_df = materialize_result(
            _join_by_address(candidates, first_seen, "left").select(
                *DOCUMENT_KEYS, spans
            )
        )

    deduplicated = apply_batch_udf(
        spark,
        _remove_spans,
        "text string, n_words long, n_removed long",
        "text",
        "spans",
    )
    output_columns = {
        name: col(f"cut.{name}") for name in ("text", "n_words", "n_removed")
    }
    output_columns["removed"] = coalesce("spans", array())
    docs_with_spans = _join_by_address(keyed_docs, spans_df, "left")
    return restore_passthrough_columns(
        docs_with_spans.withColumn("cut", deduplicated), docs, output_columns
    )


def _find_candidate_windows(
    texts: DataFrame, width: int, shards: int, cells: int
) -> DataFrame:
    """Return `(id, variant, start)` for each window that the merged sketch counts more than once."""

    def estimate_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _estimate_duplicates(list(batches), cells)

    # A window's shard depends on its batch, so batches must be deterministic across task retries.
    sketches = texts.sortWithinPartitions(*DOCUMENT_KEYS).mapInArrow(
        partial(_sketch_windows, width=width, shards=shards), _SKETCH_SCHEMA
    )
    return sketches.groupBy("shard").applyInArrow(estimate_shard, _POSITION_SCHEMA)


def _join_by_address(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    # The right side grows with the corpus, so avoid a broadcast. A sort-merge join can spill.
    return left.join(right.hint("merge"), DOCUMENT_KEYS, how)


def _collect_sorted_starts() -> Column:
    return sort_array(collect_list("start"))


def _merge_spans(starts: Column, width: int) -> Column:
    """Merge overlapping or adjacent windows of `width` words into spans. `starts` must be sorted."""

    def has_gap(earlier: Column, later: Column) -> Column:
        return coalesce(later - earlier > width, lit(True))

    def build_span(first: Column, last: Column) -> Column:
        return struct(first.alias("start"), (last + width).alias("end"))

    first_starts = F.filter(starts, lambda start, i: has_gap(get(starts, i - 1), start))
    last_starts = F.filter(starts, lambda start, i: has_gap(start, get(starts, i + 1)))
    return zip_with(first_starts, last_starts, build_span)


class CountMinSketch:
    """A count-min sketch of 32-bit items. Counters saturate at 2, enough to detect duplicates."""

    def __init__(self, cells: int, depth: int = 3):
        self._bits = max(cells, 2).bit_length()
        self._counters = np.zeros((depth, 1 << self._bits), np.uint8)
        self._multipliers = mix64(
            np.arange(1, depth + 1, dtype=np.uint64) * GOLDEN_GAMMA
        ) | np.uint64(1)

    def merge(self, items: np.ndarray, counts: np.ndarray) -> None:
        """Add a sparse sketch, given as items and their counts."""
        for counters, cells in self._rows(np.repeat(items, counts)):
            cells.sort()
            counters[cells] = np.minimum(counters[cells] + 1, 2)
            counters[cells[1:][cells[1:] == cells[:-1]]] = 2

    def estimate(self, items: np.ndarray) -> np.ndarray:
        """Return an upper bound on each item's count, capped at 2."""
        return np.minimum.reduce(
            [counters[cells] for counters, cells in self._rows(items)]
        )

    def _rows(self, items: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        items = items.astype(np.uint64)
        for counters, multiplier in zip(self._counters, self._multipliers):
            yield counters, (items * multiplier >> (64 - self._bits)).astype(np.uint32)


def _sketch_windows(
    batches: Iterator[pa.RecordBatch], width: int, shards: int
) -> Iterator[pa.RecordBatch]:
    """Yield a sparse sketch of each batch's window counts, with one row per shard."""
    for batch in batches:
        words = split_words(batch["text"])
        doc_indices, starts = expand_group_indices(
            np.maximum(words.counts - width + 1, 0)
        )
        hashes = _hash_windows(words, width, doc_indices, starts, seed=1)
        unique_hashes, first_indices, counts = np.unique(
            hashes, return_index=True, return_counts=True
        )
        columns = _build_position_columns(batch, doc_indices, starts)
        shard_keys = mix64((columns["id"] ^ columns["variant"]).view(np.uint64))
        codes = np.zeros(len(doc_indices), np.int32)
        capped_counts = np.zeros(len(doc_indices), np.int8)
        shard_keys[first_indices], codes[first_indices] = (
            unique_hashes,
            unique_hashes.astype(np.int32),
        )
        capped_counts[first_indices] = np.minimum(counts, 2)
        columns |= {"code": codes, "count": capped_counts}

        shard_ids = (shard_keys >> 32).astype(np.int64) % shards
        order = np.argsort(shard_ids, kind="stable")
        unique_shards, sizes = np.unique(shard_ids, return_counts=True)
        list_columns = {
            name: list_array(counts_to_offsets(sizes), values[order])
            for name, values in columns.items()
        }
        yield pa.record_batch({"shard": unique_shards, **list_columns})


def _estimate_duplicates(
    batches: list[pa.RecordBatch], cells: int
) -> Iterator[pa.RecordBatch]:
    sketch = CountMinSketch(cells)
    codes = [batch["code"].flatten().to_numpy().view(np.uint32) for batch in batches]
    for batch, items in zip(batches, codes):
        sketch.merge(items, batch["count"].flatten().to_numpy())
    for batch, items in zip(batches, codes):
        is_candidate = (batch["count"].flatten().to_numpy() == 0) | (
            sketch.estimate(items) > 1
        )
        yield pa.record_batch(
            {name: batch[name].flatten() for name in _POSITION_COLUMNS}
        ).filter(is_candidate)


def _fingerprint_windows(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = split_words(batch["text"])
        doc_indices = pc.list_parent_indices(batch["starts"]).to_numpy()
        starts = batch["starts"].flatten().to_numpy()
        high, low = (
            _hash_windows(words, width, doc_indices, starts, seed).view(np.int64)
            for seed in (2, 3)
        )
        yield pa.record_batch(
            {
                **_build_position_columns(batch, doc_indices, starts),
                "high": high,
                "low": low,
            }
        )


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    """Remove the words in each span, along with their trailing whitespace."""
    offsets, data = text_bytes(texts)
    words = split_words(texts)
    doc_indices, span_starts, span_ends = _flatten_spans(spans)
    word_starts = np.append(words.starts, len(data))
    byte_starts = word_starts[words.first[doc_indices] + span_starts]
    byte_ends = np.minimum(
        word_starts[words.first[doc_indices] + span_ends], offsets[doc_indices + 1]
    )

    boundaries = np.column_stack([byte_starts, byte_ends]).ravel()
    output_data = np.concatenate(np.split(data, boundaries)[::2])
    first_span = np.searchsorted(doc_indices, np.arange(len(offsets)))
    output_offsets = (
        offsets - counts_to_offsets(byte_ends - byte_starts)[first_span]
    ).astype(np.int32)
    output_texts = pa.StringArray.from_buffers(
        len(texts), *map(pa.py_buffer, (output_offsets, output_data))
    )
    columns = {
        "text": pc.if_else(texts.is_valid(), output_texts, None),
        "n_words": words.counts,
        "n_removed": np.diff(counts_to_offsets(span_ends - span_starts)[first_span]),
    }
    return pa.record_batch(columns).to_struct_array()


def _hash_windows(
    words: Words, width: int, doc_indices: np.ndarray, starts: np.ndarray, seed: int
) -> np.ndarray:
    return mix64(
        window_hashes(words.hashes(seed), width)[words.first[doc_indices] + starts]
    )


def _build_position_columns(
    batch: pa.RecordBatch, doc_indices: np.ndarray, starts: np.ndarray
) -> dict[str, np.ndarray]:
    """Build the `_POSITION_SCHEMA` columns for the given windows."""
    key_columns = {name: batch[name].to_numpy()[doc_indices] for name in DOCUMENT_KEYS}
    return {**key_columns, "start": starts.astype(np.int32)}


def _flatten_spans(spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and end of every span."""
    flat_spans = spans.flatten()
    row_indices = pc.list_parent_indices(spans).to_numpy()
    return (
        row_indices,
        flat_spans.field("start").to_numpy(),
        flat_spans.field("end").to_numpy(),
    )
