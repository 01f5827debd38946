import math
import random
import re
from collections import Counter
from fractions import Fraction
from itertools import accumulate

import pyarrow as pa
from pyspark.sql.functions import col, explode, lit

from epiloom.llm import queries
from epiloom.llm.quality_rules import (
    max_allowed_failures,
    calibrate_cutoffs,
    apply_quality_cutoffs,
    measure,
)
from tests.comparing import bag, get_physical_plan, collect_tuples
from tests.llm.brute_force import compute_quality_counts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_rows,
    read_texts,
)

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def expected_baseline_result(text: str | None) -> tuple:
    counts = compute_quality_counts(text)
    return *counts, counts[0] < 20 or 100 * counts[-1] > 30 * counts[0]


def test_quality_signals_match_brute_force(spark):
    rng = random.Random(1)
    window = generate_text(8, 0)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "a " * 8,
            "a " * 9,
            "x\n \n \nx\nx\r\n<#*$%&|>\n\n",
            generate_text(30_000, 1) * 2,
        ),
        *(
            f"{generate_text(a, 1)} {window} {generate_text(b, 2)}\n{window}"
            for a in range(6)
            for b in range(6)
        ),
        *(" ".join(rng.choices(["a", "b", "a\n"], k=size)) for size in range(80)),
    ]
    rows = [*enumerate(texts), (None, "same"), (None, "same")]
    signals = measure(documents(spark, rows, "source", "words", "n_words"))
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(signals))
    assert bag(signals.select("doc_id", *COUNT_COLUMNS, "base_failed")) == Counter(
        (doc_id, *expected_baseline_result(text)) for doc_id, text in rows
    )


def test_max_allowed_failures_matches_exact_binomial_bound(spark):
    def exact_bound(n: int) -> int:
        terms = (math.comb(n, k) * 19 ** (n - k) for k in range(n // 20 + 1))
        return sum(tail <= Fraction(20**n, 100) for tail in accumulate(terms)) - 1

    sizes = [0, 1, 89, 90, 500, 20_000]
    trials = spark.range(1).select(explode(lit(sizes)).alias("n"))
    actual = trials.select(max_allowed_failures(col("n"), 0.05, 0.01))
    assert collect_tuples(actual) == [(exact_bound(size),) for size in sizes]


def test_stratum_cutoffs_require_sufficient_label_evidence(spark):
    # Stratum, severity, label, number of documents, and whether they should be kept.
    groups = [
        ("plain", 0.5, 1, 300, True),
        *(("plain", 3.0, 0, 40, False), ("plain", 3.0, None, 5, False)),
        # Rejecting the bad documents here would also reject a tenth of the good ones.
        *(
            ("code", 0.5, 1, 270, True),
            ("code", 4.0, 1, 30, True),
            ("code", 3.0, 0, 200, True),
        ),
        # These strata only have enough labels to calibrate a cutoff when pooled.
        *(
            ("small", 0.5, 1, 60, True),
            (None, 0.5, 1, 60, True),
            ("small", 9.0, 0, 3, False),
        ),
        *(("unlabelled", 9.0, None, 2, False), ("unlabelled", 3.0, None, 2, True)),
    ]
    rows = [
        {
            "stratum": stratum,
            "severity": severity,
            "quality": label,
            "wanted": should_keep,
        }
        for stratum, severity, label, count, should_keep in groups
        for _ in range(count)
    ]
    table = pa.Table.from_pylist(rows).append_column(
        "doc_id", pa.array(range(len(rows)))
    )
    signals = spark.createDataFrame(table).withColumn("base_failed", lit(False))
    labels = signals.select("doc_id", "quality")
    unique_docs = signals.drop("quality").withColumn("text_hash", col("doc_id"))

    cutoffs = calibrate_cutoffs(unique_docs, labels.union(labels))
    assert set(collect_tuples(cutoffs)) == {
        ("plain", 1.75, 300, 0, 40),
        ("code", None, 300, 0, 0),
        (None, 4.75, 120, 0, 3),
    }
    matches = apply_quality_cutoffs(unique_docs, cutoffs).select(
        col("kept") == col("wanted")
    )
    assert bag(matches) == {(True,): len(rows)}
    cutoffs_from_duplicates = calibrate_cutoffs(
        unique_docs.withColumn("text_hash", lit(1)), labels
    )
    assert collect_tuples(cutoffs_from_duplicates.select("stratum", "cutoff")) == [
        (None, None)
    ]


def test_only_baseline_rules_apply_without_labels(spark):
    empty_labels = spark.createDataFrame([], "doc_id long, quality int").limit(0)
    signals = measure(
        documents(spark, [(1, None), (2, generate_text(50, 1).upper())], "source")
    )
    cutoffs = calibrate_cutoffs(signals, empty_labels)
    assert set(
        collect_tuples(apply_quality_cutoffs(signals, cutoffs).select("doc_id", "kept"))
    ) == {(1, False), (2, True)}
    assert apply_quality_cutoffs(signals.limit(0), cutoffs).collect() == []


def test_job_rejects_low_quality_and_keeps_high_quality_documents(spark, sample_dir):
    rows_by_id = {
        row.doc_id: row for row in queries.quality_verdicts(spark, sample_dir).collect()
    }
    texts = read_texts(sample_dir)
    assert {doc_id: row[1:7] for doc_id, row in rows_by_id.items()} == {
        doc_id: expected_baseline_result(text) for doc_id, text in texts.items()
    }
    labelled = (
        (row["quality"], rows_by_id[row["doc_id"]])
        for row in read_rows(sample_dir, "labels")
    )
    confusion_matrix = Counter(
        (quality, row.kept) for quality, row in labelled if not row.base_failed
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, False] >= 5 * confusion_matrix[0, True]
