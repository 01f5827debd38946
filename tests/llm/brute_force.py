"""Brute-force reference implementations of the operators in pure Python."""

import hashlib
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_ngrams(words: list[str], width: int) -> list[tuple[str, ...]]:
    return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]


def deduplicate_spans(texts: dict[int, str | None], width: int) -> dict[int, list[str]]:
    seen, deduplicated = set(), {}
    for doc_id in sorted(texts):
        words, duplicate_positions = split_words(texts[doc_id]), set()
        for i, ngram in enumerate(get_ngrams(words, width)):
            if ngram in seen:
                duplicate_positions.update(range(i, i + width))
            seen.add(ngram)
        deduplicated[doc_id] = [
            word for i, word in enumerate(words) if i not in duplicate_positions
        ]
    return deduplicated


def get_shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = split_words((text or "").encode().lower().decode())
    return set(get_ngrams(words, min(width, len(words)))) if words else set()


def find_connected_components(
    texts: dict[int, str | None], width: int, threshold: str
) -> dict[int, int]:
    shingles = {doc_id: get_shingles(text, width) for doc_id, text in texts.items()}
    neighbours = defaultdict(list)
    min_jaccard = Fraction(threshold)
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and overlap >= min_jaccard * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            neighbours[a].append(b)
            neighbours[b].append(a)
    component_ids = {}
    for root in sorted(shingles):
        stack = [root]
        while stack:
            if (doc_id := stack.pop()) not in component_ids:
                component_ids[doc_id] = root
                stack += neighbours[doc_id]
    return component_ids


def compute_quality_counts(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = get_ngrams(words, 8)
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def _extract_digits(found: re.Match) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", found[0])]


def _is_valid_card_number(found: re.Match) -> bool:
    digits = _extract_digits(found)[::-1]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 12 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda found: all(float(octet) <= 255 for octet in found[0].split(".")),
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", _is_valid_card_number),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda found: 9 <= len(_extract_digits(found)) <= 15,
    ),
}
SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda found: len(found[2]) >= 6,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda found: len(found[0]) >= 20),
    "hex": ("[0-9a-f]+", lambda found: len(found[0]) >= 24),
}


def find_baseline_spans(text: str | None, rules: dict) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *found.span())
        for kind, (pattern, is_valid) in rules.items()
        for found in re.finditer(pattern, text or "")
        if is_valid(found)
    ]
    return sorted(spans, key=lambda span: span[1])


def build_span_report(text: str | None, rules: dict) -> tuple:
    spans = find_baseline_spans(text, rules)
    counts = (sum(span[0] == kind for span in spans) for kind in rules)
    return *counts, sha256(
        ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
    )
