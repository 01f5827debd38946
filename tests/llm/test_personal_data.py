"""Tests for PII redaction. All addresses, numbers and names are synthetic."""

import random
import re
from collections import Counter

from epiloom.llm import queries
from epiloom.llm.personal_data import redact_pii
from tests.comparing import bag, get_physical_plan
from tests.llm.brute_force import PII_RULES, find_baseline_spans, build_span_report
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, read_texts

TRICKY = [
    "🦜 a@b.c_d@e.f x@y @z.z a@@b.c é@example.com 1.2.3.4@5.6.7.8",
    "1.2.3.4.5.6.7.8 256.1.1.1.1 000255.0.0.0 99999999999999999999.1.1.1 10.0.0.1\n",
    "4111 1111-1111 1111, 4111111111111112, 4111  1111 1111 1111, 00000000000, 000000000000",
    "+1 (555) 010-0199. +12345678 +4111111111111111 +123456789 (+49) +000000000000",
    "🦜 10.0.0.1 and " * 300,
    "0-" * 20_000 + " a@b" + ".c" * 20_000,
]


def test_baseline_spans_match_reference_regexes(spark):
    rng = random.Random(1)
    fragments = [
        "0",
        "0",
        "00",
        "25",
        "0.0",
        ".",
        " ",
        "-",
        "+",
        "@",
        "a",
        "_",
        "(",
        "🦜",
        "\n",
    ]
    fuzz_texts = ("".join(rng.choices(fragments, k=300)) for _ in range(150))
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *TRICKY, *fuzz_texts]),
        (None, TRICKY[0]),
        (None, TRICKY[0]),
    ]
    # A term cannot disclose over 100% of an entity's information, so only baseline spans remain.
    result = redact_pii(documents(spark, rows, "spans", "digest"), disclosure=2)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result))
    redacted_rows = result.collect()
    assert Counter(
        (row.doc_id, row.digest, *((s.kind, s.start, s.end) for s in row.spans))
        for row in redacted_rows
    ) == Counter(
        (doc_id, "digest", *find_baseline_spans(text, PII_RULES))
        for doc_id, text in rows
    )
    texts = {row.doc_id: row.text for row in redacted_rows}
    assert [texts[doc_id] for doc_id in range(len(EDGE_CASE_TEXTS))] == EDGE_CASE_TEXTS
    assert texts[None] == "🦜 [EMAIL][EMAIL] x@y @z.z a@@b.c é@example.com [EMAIL]"
    assert texts[len(EDGE_CASE_TEXTS) + 4] == "🦜 [IP] and " * 300


def test_generalises_or_removes_quasi_identifiers(spark):
    texts = [
        *(f"the letter {n} from Leandra Xylander, LX@example.com" for n in range(3)),
        *(["the letter from Quintus, once@example.com"] * 5),
        *(f"the letter from {generate_text(5, seed)}" for seed in range(60)),
        "Leandra has no address here",
    ]
    result = redact_pii(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    assert result[0].text == "the letter 0 from le… [REMOVED], [EMAIL]"
    assert [span.kind for span in result[0].spans] == [
        "generalised",
        "removed",
        "email",
    ]
    assert [row.text for row in result[3:8]] == [
        "the letter from [REMOVED], [EMAIL]"
    ] * 5
    assert [row.text for row in result[8:]] == texts[8:]


def test_redacts_entity_occurring_in_single_document(spark):
    expected = {
        "from Quintus, once@example.com": "from [REMOVED], [EMAIL]",
        "from Zoëlla@example.com": "from [REMOVED][EMAIL]",
        "from harbour 10.0.0.1": "from harbour [IP]",
        "from harbour": "from harbour",
    }
    # In a corpus this large, without discounting, a term that co-occurs with an entity in one of
    # its two documents would be wrongly flagged as a disclosure.
    background_texts = ["from example com zone"] * 2000
    result = (
        redact_pii(documents(spark, enumerate([*expected, *background_texts])))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in result] == [*expected.values(), *background_texts]
    assert [span.value for span in result[0].spans] == ["Quintus", "once@example.com"]


def test_empty_input_returns_no_rows(spark):
    assert redact_pii(documents(spark, [])).collect() == []


def test_personal_data_spans_matches_reference_regexes(spark, sample_dir):
    assert bag(queries.personal_data_spans(spark, sample_dir).drop("spans")) == Counter(
        (doc_id, *build_span_report(text, PII_RULES))
        for doc_id, text in read_texts(sample_dir).items()
    )
