"""Secret detection by regex rules and token randomness, using only built-in Spark functions.

Two character-level Markov models, one for random strings and one for ordinary identifiers, are
fitted on labelled samples. A token is a secret if it is far more likely under the first model. The
log-likelihood ratios form a fixed-size lookup table embedded in the query plan, so scanning is a
map-only operation.
"""

import json
import math
import string
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    base64,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    from_json,
    get,
    greatest,
    initcap,
    left,
    lit,
    lower,
    md5,
    pmod,
    position,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    stack,
    struct,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from epiloom.llm.documents import (
    sample_distinct_keys,
    restore_passthrough_columns,
    text_or_empty,
    nest_passthrough_columns,
)
from epiloom.llm.spans import RegexRule, find_spans, bind_once, part, rewrite

_KEYWORD_PATTERN = "(?i:password|passwd|secret|token|api_?key)"
_ASSIGNMENT_PATTERN = _KEYWORD_PATTERN + r"""["']?\x20*[:=]\x20*["']?([\w+/.=-]+)"""

BASE_RULES = [
    RegexRule(
        "assign",
        _ASSIGNMENT_PATTERN,
        lambda match: F.length(regexp_extract(match, _ASSIGNMENT_PATTERN, 1)) >= 6,
    ),
    RegexRule("access", "AKIA[A-Z0-9]{16,}", clue="AKIA"),
    RegexRule("hex", "[0-9a-f]{24,}"),
]

ALPHABET = string.ascii_letters + string.digits + "+/_-"
MASK = "[REDACTED]"

# Minimum total log-likelihood ratio, so that short words with a few unusual letters aren't flagged.
MIN_RANDOMNESS_BITS = 15.0

# Excludes placeholders such as "xxxx", which look unlike ordinary words but are not secrets.
MIN_DISTINCT_CHARACTERS = 8

# Maximum number of documents sampled to train the models.
SAMPLE_DOCUMENTS = 500

# Words that are common in identifiers, which a corpus of prose may lack.
CODE_WORDS = """
abstract access account action adapter add address application array async attribute authentication
backup base block body buffer build button cache callback change check child class client close code
collection column command component config connection constant container content context controller
convert copy count create current customer data database debug default delete description directory
display document download element empty enable error event exception execute export factory field
file filter find format function get global group handler header helper image import index info
input instance interface internal invalid item job json key label layout length level library limit
line link list listener load local lock log manager map maximum member message method model module
name network next node notification number object open option order output package page parameter
parse path payment policy post process product project property provider public query queue read
record register remove request resource response result retry return save schema search security
select server service session set settings size source start state status storage stream string
system table task template test text thread time timeout type update user util validate value
version view window work wrapper write
""".split()

# Additive smoothing pseudocount, which gives unseen transitions a nonzero probability.
_SMOOTHING = 0.5


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios in bits (random vs. ordinary) for each bigram over `ALPHABET`."""

    bits: tuple[float, ...]

    def log_likelihood_ratio(self, token: Column) -> Column:
        """Score a token's randomness in bits, skipping bigrams with non-`ALPHABET` characters."""
        lookup_table = from_json(lit(json.dumps(self.bits)), "array<double>")
        return aggregate(
            _bigram_indices(token),
            lit(0.0),
            lambda acc, bigram: acc + get(lookup_table, bigram),
        )


def fit_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit both Markov models on `(token, is_secret)` rows, skipping rows that contain a null.

    If either class is missing, there is nothing to compare and the model scores every token as 0.
    """
    bigrams = samples.select(
        col("is_secret").cast("boolean"), explode(_bigram_indices(col("token")))
    )
    rows = bigrams.dropna().groupBy("is_secret", "col").count().collect()
    bigram_counts = Counter(
        {(is_secret, bigram): count for is_secret, bigram, count in rows}
    )
    alphabet_size = len(ALPHABET)
    if len({is_secret for is_secret, _ in bigram_counts}) < 2:
        return RandomnessModel((0.0,) * alphabet_size**2)
    context_counts = Counter()
    for (is_secret, bigram), count in bigram_counts.items():
        context_counts[is_secret, bigram // alphabet_size] += count

    def transition_prob(is_secret: bool, bigram: int) -> float:
        smoothed_total = (
            context_counts[is_secret, bigram // alphabet_size]
            + _SMOOTHING * alphabet_size
        )
        return (bigram_counts[is_secret, bigram] + _SMOOTHING) / smoothed_total

    ratios = (
        transition_prob(True, bigram) / transition_prob(False, bigram)
        for bigram in range(alphabet_size**2)
    )
    return RandomnessModel(tuple(round(math.log2(ratio), 4) for ratio in ratios))


def build_training_samples(
    docs: DataFrame, sample_size: int = SAMPLE_DOCUMENTS
) -> DataFrame:
    """Generate synthetic labelled tokens from a sample of an unlabelled corpus.

    Negative examples are pairs of sampled words or `CODE_WORDS`, joined in common naming styles.
    Positive examples are hashes of the same pairs, encoded in alphabets commonly used for keys.
    """
    texts = sample_distinct_keys(
        docs.select(text_or_empty().alias("text")), "text", sample_size
    )
    prose_words = texts.select(
        regexp_extract_all(lower("text"), lit("[a-z]+"), 0).alias("words")
    )
    code_words = docs.sparkSession.range(len(CODE_WORDS)).select(
        _shuffle_words(CODE_WORDS).alias("words")
    )
    words = col("words")
    pair_starts = sequence(lit(0), size(words) - 2, lit(2))
    pairs = transform(pair_starts, lambda start: part(words, start, start + 2))
    num_partitions = docs.sparkSession.sparkContext.defaultParallelism
    word_lists = (
        prose_words.unionByName(code_words)
        .filter(size(words) > 1)
        .repartition(num_partitions, "words")
        .distinct()
    )
    pair = col("pair")

    def choose_by_hash(*variants: Column) -> Column:
        choice = pmod(F.hash(pair), lit(len(variants)))
        return coalesce(
            *(when(choice == i, variant) for i, variant in enumerate(variants))
        )

    first = pair[0]
    second = pair[1]
    number = pmod(xxhash64(pair), lit(2100)).cast("string")
    identifier = choose_by_hash(
        concat(first, second),
        concat(first, initcap(second)),
        concat(initcap(first), initcap(second)),
        concat_ws("_", first, second),
        concat_ws("/", first, second),
        concat_ws("-", first, number, second),
        upper(concat_ws("_", first, second)),
    )
    hex_digest = md5(concat_ws(" ", pair))
    base64_digest = left(base64(unhex(hex_digest)), lit(21))
    random_token = choose_by_hash(
        base64_digest,
        translate(base64_digest, "+/", "-_"),
        translate(base64_digest, "+/", ""),
        upper(translate(base64_digest, "+/", "")),
        lower(translate(base64_digest, "+/", "")),
        left(hex_digest, lit(12)),
        upper(left(hex_digest, lit(12))),
    )
    samples = stack(lit(2), identifier, lit(False), random_token, lit(True))
    return word_lists.select(explode(pairs).alias("pair")).select(
        samples.alias("token", "is_secret")
    )


def scan_secrets(
    docs: DataFrame, model: RandomnessModel, bits_per_character: float = 0.75
) -> DataFrame:
    """Redact secrets in the full `text` and add a `spans` column, replacing any existing one.

    In addition to `BASE_RULES` matches, a non-placeholder token yields a span of kind `random` if
    its score meets both `bits_per_character` and `MIN_RANDOMNESS_BITS`. Spans of different kinds
    may overlap. Null and empty texts are unchanged, with no spans. Rows are scanned independently.
    """

    def looks_random(token: Column) -> Column:
        length = F.length(token)
        min_bits = greatest(bits_per_character * length, lit(MIN_RANDOMNESS_BITS))
        has_enough_distinct_chars = (
            size(array_distinct(split(token, ""))) >= MIN_DISTINCT_CHARACTERS
        )
        return has_enough_distinct_chars & (
            model.log_likelihood_ratio(token) >= min_bits
        )

    # Shorter tokens cannot contain enough distinct characters.
    token_pattern = rf"(?<![\w+/-])[\w+/-]{{{MIN_DISTINCT_CHARACTERS},}}"
    spans = find_spans(
        text_or_empty(), [*BASE_RULES, RegexRule("random", token_pattern, looks_random)]
    )
    masked = rewrite(col("text"), col("spans"), lambda span: lit(MASK))
    return restore_passthrough_columns(
        nest_passthrough_columns(docs, spans.alias("spans")),
        docs,
        {"text": masked, "spans": col("spans")},
    )


def _bigram_indices(token: Column) -> Column:
    """Return the lookup table index of each bigram of `ALPHABET` characters in the token."""
    codes = transform(split(token, ""), lambda char: position(char, lit(ALPHABET)))

    def to_index(code: Column, next_code: Column) -> Column:
        return when(
            (code > 0) & (next_code > 0), (code - 1) * len(ALPHABET) + next_code - 1
        )

    return bind_once(
        codes, lambda c: array_compact(zip_with(c, F.slice(c, 2, size(c)), to_index))
    )


def _shuffle_words(words: list[str]) -> Column:
    """Shuffle the words deterministically, seeded by the row's `id`."""
    word_array = split(lit(" ".join(words)), " ")
    keyed_words = transform(
        word_array, lambda word: struct(xxhash64("id", word), word.alias("word"))
    )
    return sort_array(keyed_words)["word"]
