"""Tests for secret scanning. All keys, tokens and passwords are synthetic."""

import random
import re
import string
from collections import Counter

import pytest

from epiloom.llm import queries
from epiloom.llm.secret_scan import (
    build_training_samples,
    fit_randomness_model,
    scan_secrets,
)
from tests.comparing import get_physical_plan
from tests.llm.brute_force import SECRET_RULES, find_baseline_spans, build_span_report
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, read_texts

TRICKY = [
    "🦜 PassWord' = \"hunter22\" apikey:abcde API_KEY  :'a.b-c=d' token:token:abcdefg toKen=é",
    "ſecret=abcdefgh toKen=abcdefgh token\t=abcdefgh",
    f"AKIA{'A' * 15} AKIA{'A' * 16} {'a' * 23} x{'0f' * 12}x secret={'ab' * 15} end",
]
IDENTIFIERS = [
    "getCustomerAccountBalance",
    "MAXIMUM_CONNECTION_RETRY_COUNT",
    "AbstractSingletonProxyFactoryBean",
    "src/main/resources/application-properties",
    "internationalization_settings_2024",
    "Donaudampfschifffahrtsgesellschaft",
    "x" * 40,
    "-" * 40,
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_randomness_model(
        build_training_samples(
            documents(spark, [(1, generate_text(500, 1)), (2, None)])
        )
    )


def test_baseline_spans_match_reference_patterns(spark, model):
    rows = [
        *enumerate([*TRICKY, *EDGE_CASE_TEXTS, "token=abcdef " * 3000]),
        (None, "a"),
        (None, "a"),
    ]
    result = scan_secrets(documents(spark, rows, "spans", "row"), model)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result))
    actual = result.collect()
    assert Counter(
        (
            row.doc_id,
            row.row,
            *((s.kind, s.start, s.end) for s in row.spans if s.kind in SECRET_RULES),
        )
        for row in actual
    ) == Counter(
        (doc_id, "row", *find_baseline_spans(text, SECRET_RULES))
        for doc_id, text in rows
    )
    texts = {row.doc_id: row.text for row in actual}
    assert (
        texts[0]
        == "🦜 [REDACTED]\" apikey:abcde [REDACTED]' token:token:abcdefg toKen=é"
    )
    assert texts[2].endswith("x[REDACTED]x [REDACTED] end")
    assert all(row.spans or row.text == dict(rows)[row.doc_id] for row in actual)


def test_redacts_unseen_random_strings_but_not_identifiers(spark, model):
    rng = random.Random(1)
    letter_sets = [
        string.ascii_letters,
        string.ascii_uppercase,
        string.ascii_lowercase,
        "ABCDEF",
    ]
    alphabets = (letters + string.digits for letters in letter_sets for _ in range(50))
    keys = ["".join(rng.choices(alphabet, k=32)) for alphabet in alphabets]
    rows = enumerate(f"see {token} here" for token in IDENTIFIERS + keys)
    scanned = scan_secrets(documents(spark, rows), model).orderBy("doc_id").collect()
    is_redacted = [row.text == "see [REDACTED] here" for row in scanned]
    assert not any(is_redacted[: len(IDENTIFIERS)])
    assert sum(is_redacted) >= 0.97 * len(keys)


def test_redacts_short_random_tokens_but_not_ordinary_words(spark, model):
    rng = random.Random(2)
    alphabet = string.ascii_letters + string.digits
    keys = [
        "".join(rng.choices(alphabet, k=size))
        for size in range(12, 20)
        for _ in range(10)
    ]
    words = [
        "a",
        "x1",
        "quiz",
        "userName",
        "MAX_RETRY",
        "src/main",
        "2024-05-01",
        "x" * 19,
    ]
    scanned = scan_secrets(documents(spark, enumerate(words + keys)), model).orderBy(
        "doc_id"
    )
    texts = [row.text for row in scanned.collect()]
    assert texts[: len(words)] == words
    assert texts.count("[REDACTED]") >= 0.8 * len(keys)


def test_single_class_samples_produce_zero_weights(spark):
    samples = spark.sql(
        "FROM VALUES ('abc', true), (NULL, false), ('d', NULL) t(token, is_secret)"
    )
    assert not any(fit_randomness_model(samples).bits)


def test_job_reports_baseline_matches_without_flagging_prose(spark, sample_dir):
    texts = read_texts(sample_dir)
    actual = queries.secret_spans(spark, sample_dir).collect()
    assert Counter(row[:-1] for row in actual) == Counter(
        (doc_id, *build_span_report(text, SECRET_RULES))
        for doc_id, text in texts.items()
    )
    assert all(row.n_assign or row.n_hex or not row.spans for row in actual)
