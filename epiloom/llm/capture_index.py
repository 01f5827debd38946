"""Merge sorted capture runs from multiple archives into one index ordered by URL key and timestamp.

Captures are range-partitioned into partitions of bounded size, and each task performs a k-way merge
with a loser tree. Partitioning uses the full sort key, including archive and offset, so even the
captures of a single hot URL are spread across as many tasks as needed.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    btrim,
    col,
    concat,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    reverse,
    sort_array,
    split,
    when,
)

CAPTURE_ORDER = ["url_key", "timestamp", "archive", "offset"]
CAPTURES_PER_RANGE = 200_000

_HOST_PREFIX_PATTERN = r"(?s)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\d*\.)?"
_URL_PATTERN = _HOST_PREFIX_PATTERN + r"([^/?#:]*)([^/?#]*)([^?#]*)\??([^#]*)"


def url_key(url: Column) -> Column:
    """Normalize a URL to a SURT-style key, so that a site's pages and URL variants sort together.

    `https://www.Example.com:443/A/?y=1&x=2#top` becomes `com,example)/a?x=2&y=1`.
    """
    host, port, path, query = (
        regexp_extract(lower(url), _URL_PATTERN, group) for group in range(1, 5)
    )
    return concat(
        array_join(reverse(split(host, r"\.")), ","),
        when(port.isin(":80", ":443"), "").otherwise(port),
        lit(")/"),
        btrim(path, lit("/")),
        when(query == "", "").otherwise("?"),
        array_join(sort_array(split(query, "&")), "&"),
    )


def merge_runs(
    runs_df: DataFrame, captures_per_range: int = CAPTURES_PER_RANGE
) -> DataFrame:
    """Merge the captures of all archives in `CAPTURE_ORDER` and add an increasing `position`.

    Each archive's captures must already follow `CAPTURE_ORDER` when read by `offset`; an unsorted
    run raises an error. `runs_df` is scanned several times, so it should be a stored table.
    """
    runs_df = runs_df.drop("position")
    num_partitions = (
        runs_df.count() // captures_per_range
        + runs_df.sparkSession.sparkContext.defaultParallelism
    )
    merged_df = runs_df.repartitionByRange(num_partitions, *CAPTURE_ORDER).mapInArrow(
        _merge_range, runs_df.schema
    )
    return merged_df.withColumn("position", monotonically_increasing_id())


def history(index_df: DataFrame, url: str) -> DataFrame:
    """Return all captures with the same normalized key as `url`, oldest first."""
    return index_df.filter(col("url_key") == url_key(lit(url))).orderBy("position")


def loser_tree_merge(runs: Sequence[Iterable[Any]]) -> Iterator[Any]:
    """Merge k sorted runs with about log2(k) comparisons per item; ties go to the earlier run.

    Run r is leaf k + r of a binary tree whose internal nodes store the loser of each comparison.
    The next item from the winning run is compared only with the losers on its path to the root.
    """
    iterators = [iter(run) for run in runs]
    num_runs = len(runs)

    def next_entry(run_idx: int) -> tuple[bool, Any, int]:
        for item in iterators[run_idx]:
            return False, item, run_idx
        return True, None, run_idx

    if not num_runs:
        return
    winners = [None] * num_runs + [next_entry(run_idx) for run_idx in range(num_runs)]
    losers = [None] * num_runs
    for node in range(num_runs - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])

    exhausted, item, run_idx = winners[1]
    while not exhausted:
        yield item
        winner = next_entry(run_idx)
        node = num_runs + run_idx
        if winner < (False, item, run_idx):
            raise ValueError(f"run {run_idx} is not sorted")
        while node := node // 2:
            if losers[node] < winner:
                losers[node], winner = winner, losers[node]
        exhausted, item, run_idx = winner


def _merge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if not (batches := list(batches)):
        return
    captures = pa.Table.from_batches(batches)
    archive_ids = (
        captures["archive"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    # A shuffle does not preserve row order, so restore each run's order by sorting on offset.
    sorted_indices = np.lexsort((captures["offset"].to_numpy(), archive_ids))
    runs = np.split(
        sorted_indices, np.flatnonzero(np.diff(archive_ids[sorted_indices])) + 1
    )
    sort_keys = list(
        zip(
            *(captures[name].to_pylist() for name in CAPTURE_ORDER),
            range(len(captures)),
        )
    )
    merged_keys = loser_tree_merge([map(sort_keys.__getitem__, run) for run in runs])
    yield from captures.take([key[-1] for key in merged_keys]).to_batches()
