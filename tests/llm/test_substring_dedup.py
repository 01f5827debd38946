from collections import Counter

import numpy as np
import pytest

from epiloom.llm import queries
from epiloom.llm.substring_dedup import CountMinSketch, remove_duplicate_substrings
from epiloom.operators import reuse
from tests.comparing import bag, get_physical_plan
from tests.llm.brute_force import deduplicate_spans, sha256, split_words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    read_texts,
)


def test_sharded_deduplication_matches_brute_force(spark):
    passage = generate_text(30, 1)
    long_text = generate_text(20_000, 2)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(
            f"{generate_text(n, n)}\n{passage}\t{generate_text(n % 3, -n)}"
            for n in range(2, 60)
        ),
        *(
            long_text,
            replace_random_words(long_text, 900, 3),
            "la " * 5000,
            "a b c d",
            "a b  c d",
            "a b c",
        ),
    ]
    texts = dict(zip(range(40, -60, -1), texts))
    docs = documents(spark, texts.items())
    result = remove_duplicate_substrings(
        docs, width=4, text_bytes_per_shard=30_000
    ).collect()
    expected_words = deduplicate_spans(texts, 4)
    assert {row.doc_id: split_words(row.text) for row in result} == expected_words
    for row in result:
        assert row.n_words == len(split_words(texts[row.doc_id]))
        assert row.n_removed == row.n_words - len(expected_words[row.doc_id])
        assert sum(span.end - span.start for span in row.removed) == row.n_removed
        assert row.n_removed or row.text == texts[row.doc_id]


def test_handles_null_ids_duplicate_ids_and_column_name_collisions(spark):
    rows = [
        (None, "a b c"),
        *[(2, "x\na b\ny")] * 2,
        (1, "a b"),
        (3, "p q 1"),
        (3, "p q 2"),
    ]
    docs = documents(spark, rows, "id", "row", "spans", "cut", "n_words", "odd.name")
    result = remove_duplicate_substrings(docs, width=2)
    assert result.columns == [*docs.columns, "n_removed", "removed"]
    actual = bag(result.select("doc_id", "text", "n_words", "spans"))
    assert actual[None, "c", 3, "spans"] == actual[1, "a b", 2, "spans"] == 1
    assert actual[2, "x\ny", 4, "spans"] == 2
    assert sorted(len(text) for doc_id, text, *_ in actual if doc_id == 3) == [1, 5]


def test_finds_first_occurrences_and_merges_spans_with_native_spark(spark, monkeypatch):
    original_store, plans = reuse._store, []

    def store_spy(df, path):
        plans.append(get_physical_plan(df))
        return original_store(df, path)

    monkeypatch.setattr(reuse, "_store", store_spy)
    result = remove_duplicate_substrings(
        documents(spark, [(1, "a b c"), (2, "a b c a b x b c")]), width=2
    )
    assert {row.doc_id: row.removed for row in result.collect()} == {
        1: [],
        2: [(0, 5), (6, 8)],
    }
    assert "partial_min" in plans[-1] and "FlatMapGroupsInArrow" not in plans[-1]


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []


@pytest.mark.parametrize(("cells", "most_false_alarms"), [(10, 10_000), (40_000, 100)])
def test_merged_sketches_never_underestimate(cells, most_false_alarms):
    items = (
        np.random.default_rng(1).choice(2**32, 10_000, replace=False).astype(np.uint32)
    )
    sketch = CountMinSketch(cells)
    sketch.merge(items, np.where(np.arange(10_000) < 50, 2, 1))
    sketch.merge(items[50:100], np.ones(50, int))
    estimates = sketch.estimate(items)
    assert (estimates[:100] == 2).all() and estimates.min() >= 1
    assert (estimates[100:] == 2).sum() <= most_false_alarms


def test_job_counts_and_digests_match_brute_force(spark, corpus_dir):
    texts = read_texts(corpus_dir)
    word_counts = {doc_id: len(split_words(text)) for doc_id, text in texts.items()}
    assert bag(queries.repeated_passages(spark, corpus_dir)) == Counter(
        (
            doc_id,
            word_counts[doc_id],
            word_counts[doc_id] - len(retained_words),
            sha256(" ".join(retained_words)),
        )
        for doc_id, retained_words in deduplicate_spans(texts, 20).items()
    )
