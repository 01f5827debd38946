"""Quality rules with calibrated false rejection rates, using only built-in Spark functions.

A document's *severity* is the maximum ratio of any of its signals to that rule's nominal limit. A
cutoff on severity therefore tightens or loosens all rules together. Labelled documents, which are
not used to set the nominal limits, calibrate one cutoff per stratum by learn-then-test
(Angelopoulos et al., 2021): a cutoff is certified if an exact binomial test rejects the hypothesis
that it drops more than `risk` of the stratum's good documents. Within a stratum the cutoffs are
nested, so fixed-sequence testing needs no correction; across strata a Bonferroni correction is used.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    exp,
    explode,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from epiloom.llm.documents import WHITESPACE_CHARS, text_or_empty
from epiloom.llm.spans import bind_once
from epiloom.operators.joins import salted_join
from epiloom.operators.reuse import materialize

MIN_WORDS = 20
REPEAT_NGRAM_SIZE = 8
MAX_REPEAT_PERCENT = 30

# Rule name -> (numerator column, denominator column, ratio that corresponds to severity 1).
NOMINAL_LIMITS = {
    "symbols": ("n_symbols", "n_words", 0.1),
    "exclamations": ("n_exclamations", "n_words", 0.1),
    "capitals": ("n_capitals", "word_chars", 0.3),
    "duplicate_lines": ("n_dup_lines", "n_lines", 0.3),
    "repeated_words": ("n_repeat_words", "n_words", 0.2),
    "word_length": ("word_chars", "n_words", 12.0),
}

# The candidate cutoffs are the multiples of 1/20 up to 10.
_STEPS_PER_UNIT = 20
_MAX_CUTOFF_STEP = 200


def measure(docs: DataFrame, stratum_col: str = "source") -> DataFrame:
    """Compute quality signals over each document's full text, in one pass without a shuffle.

    Returns `doc_id`, `stratum`, `text_hash`, the signals, `base_failed`, `severity` and
    `worst_rule`. Null text is treated as empty, and text with fewer than `MIN_WORDS` words fails
    the base rules. Emits one row per input row regardless of its id; other columns are ignored.
    """
    text = col("text")
    words = col("words")
    lines = col("lines")

    def count_chars(char_class: str) -> Column:
        return length(regexp_replace(text, f"[^{char_class}]+", ""))

    tokenized = docs.select(
        "doc_id",
        col(stratum_col).cast("string").alias("stratum"),
        text_or_empty().alias("text"),
    ).withColumns(
        {
            "words": regexp_extract_all(text, lit(f"[^{WHITESPACE_CHARS}]+"), 0),
            "lines": F.filter(
                split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]")
            ),
        }
    )
    signal_exprs = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": count_chars("#*$%&|<>"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": size(lines),
        "n_capitals": count_chars(r"\p{Lu}"),
        "n_exclamations": count_chars("!"),
    }
    signals = tokenized.select(
        "doc_id",
        "stratum",
        xxhash64(text).alias("text_hash"),
        *(count.cast("long").alias(name) for name, count in signal_exprs.items()),
    )
    ratios = [
        struct(
            (col(numerator) / greatest(denominator, lit(1)) / limit).alias("ratio"),
            lit(rule),
        )
        for rule, (numerator, denominator, limit) in NOMINAL_LIMITS.items()
    ]
    worst = greatest(*ratios).cast("struct<ratio: double, rule: string>")
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return signals.withColumns(
        {
            "base_failed": (col("n_words") < MIN_WORDS) | is_repetitive,
            "severity": worst["ratio"],
            "worst_rule": worst["rule"],
        }
    )


def calibrate_cutoffs(
    signals: DataFrame, labels: DataFrame, risk: float = 0.05, error: float = 0.05
) -> DataFrame:
    """Calibrate per-stratum severity cutoffs from signals and `(doc_id, quality)` labels.

    With probability 1 - `error`, no stratum's cutoff rejects more than `risk` of the good documents
    that pass the base rules. Selects the certified cutoff with the fewest misclassifications,
    taking the median on ties. Strata with too few good labels to certify any cutoff are pooled
    under the null stratum, and the guarantee holds for that pool as a whole.

    Duplicate texts count once. Null labels are ignored, and conflicting labels resolve to good.
    Returns `(stratum, cutoff, n_good, good_rejected, bad_rejected)`; a null cutoff rejects nothing.
    """
    if not (0 < risk < 1 and 0 < error < 1):
        raise ValueError("risk and error must lie between 0 and 1")
    is_good = F.max(col("quality") == 1).alias("good")
    doc_labels = (
        labels.dropna(subset=["doc_id", "quality"]).groupBy("doc_id").agg(is_good)
    )
    step = least(ceil(col("severity") * _STEPS_PER_UNIT), lit(_MAX_CUTOFF_STEP + 1))
    histogram = materialize(
        signals.filter(~col("base_failed"))
        .join(doc_labels, "doc_id")
        .groupBy("stratum", step.alias("step"), "text_hash")
        .agg(F.max("good").alias("good"))
        .groupBy("stratum", "step")
        .agg(count_if("good").alias("good"), count_if(~col("good")).alias("bad"))
    )
    alpha = error / max(histogram.select("stratum").distinct().count(), 1)
    min_good_labels = math.log(alpha) / math.log1p(-risk)

    stratum_window = Window.partitionBy("stratum")
    higher_steps_window = stratum_window.orderBy("step").rowsBetween(
        1, Window.unboundedFollowing
    )
    effective_stratum = when(
        F.sum("good").over(stratum_window) >= min_good_labels, col("stratum")
    )
    pooled = histogram.withColumn("stratum", effective_stratum)
    sample_sizes = pooled.groupBy("stratum").agg(F.sum("good").alias("n_good"))
    sample_sizes = sample_sizes.withColumn(
        "allowed", max_allowed_failures(col("n_good"), risk, alpha)
    )
    grid = sample_sizes.withColumn(
        "step", explode(sequence(lit(0), lit(_MAX_CUTOFF_STEP + 1)))
    )
    totals = (F.sum(name).alias(name) for name in ("good", "bad", "n_good", "allowed"))
    rejected_counts = {
        f"{label}_rejected": zeroifnull(F.sum(label).over(higher_steps_window))
        for label in ("good", "bad")
    }
    # The step above the loosest cutoff is a sentinel for rejecting nothing, which needs no test.
    rejects_nothing = col("step") > _MAX_CUTOFF_STEP
    gain = col("bad_rejected") - col("good_rejected")
    tied_candidates = sort_array(
        collect_list(struct("step", "n_good", *rejected_counts))
    )
    return (
        pooled.unionByName(grid, allowMissingColumns=True)
        .groupBy("stratum", "step")
        .agg(*totals)
        .withColumns(rejected_counts)
        .filter(rejects_nothing | (col("good_rejected") <= col("allowed")) & (gain > 0))
        .withColumn("best", gain == F.max(gain).over(stratum_window))
        .filter("best")
        .groupBy("stratum")
        .agg(get(tied_candidates, shiftright(size(tied_candidates), 1)).alias("chosen"))
        .select("stratum", "chosen.*")
        .withColumn("cutoff", when(~rejects_nothing, col("step") / _STEPS_PER_UNIT))
        .select("stratum", "cutoff", "n_good", *rejected_counts)
    )


def apply_quality_cutoffs(signals: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add `cutoff` and `kept` columns. Strata missing from `cutoffs` use the pooled cutoff.

    A document exactly at its cutoff is kept. If `cutoffs` is empty, only the base rules apply.
    """
    cutoffs = materialize(cutoffs.select("stratum", struct("cutoff").alias("own")))
    pooled_cutoff = (
        cutoffs.filter(col("stratum").isNull()).agg(F.max("own.cutoff")).first()[0]
    )
    cutoff = when(col("own").isNull(), lit(pooled_cutoff)).otherwise(col("own.cutoff"))
    within_cutoff = coalesce(col("severity") <= cutoff, lit(True))
    joined = salted_join(
        signals, cutoffs, ["stratum"], by=["doc_id", "text_hash"], how="left"
    )
    return joined.select(
        *signals.columns,
        cutoff.alias("cutoff"),
        (~col("base_failed") & within_cutoff).alias("kept"),
    )


def max_allowed_failures(trials: Column, rate: float, alpha: float) -> Column:
    """Return the largest k with P(Binomial(trials, rate) <= k) <= alpha, or -1 if there is none.

    The CDF is accumulated term by term, deriving each log probability from the previous one.
    """
    log_odds = math.log(rate / (1 - rate))

    def make_state(log_pmf: Column, cdf: Column, allowed: Column) -> Column:
        return struct(
            log_pmf.alias("log_term"), cdf.alias("below"), allowed.alias("allowed")
        )

    def update_state(acc: Column, k: Column) -> Column:
        cdf = acc["below"] + exp(acc["log_term"])
        next_log_pmf = acc["log_term"] + log((trials - k) / (k + 1)) + log_odds
        return make_state(
            next_log_pmf, cdf, when(cdf <= alpha, k).otherwise(acc["allowed"])
        )

    failure_counts = sequence(lit(0).cast("long"), floor(trials * rate))
    initial_state = make_state(
        trials * math.log1p(-rate), lit(0.0), lit(-1).cast("long")
    )
    return aggregate(failure_counts, initial_state, update_state)["allowed"]


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams of `REPEAT_NGRAM_SIZE` words that occur more than once."""

    def count_covered_words(starts: Column) -> Column:
        gaps = transform(starts, lambda start, i: get(starts, i + 1) - start)
        covered_lengths = transform(
            gaps, lambda gap: least(gap, lit(REPEAT_NGRAM_SIZE))
        )
        return aggregate(covered_lengths, lit(0), lambda acc, count: acc + count)

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                *(get(sorted_ngrams, i + offset)["window"] for offset in (-1, 1))
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    ngrams = transform(
        _build_ngrams(words, REPEAT_NGRAM_SIZE),
        lambda ngram, i: struct(ngram.alias("window"), i.alias("start")),
    )
    count = bind_once(
        bind_once(sort_array(ngrams), find_duplicate_starts), count_covered_words
    )
    return when(
        bind_once(concat_ws(" ", words), _may_have_repeated_ngrams), count
    ).otherwise(0)


def _may_have_repeated_ngrams(spaced: Column) -> Column:
    """Cheaply prefilter for repeated n-grams, with no false negatives and few false positives.

    Compares the 4-grams that start at 0, 3 or 4 modulo 5. Every distance modulo 5 is a difference
    of two of these residues, so two equal 8-grams always contain such a 4-gram at the same
    relative offset.
    """
    four_gram_pattern = lit(r"\G([^ ]++ [^ ]++ [^ ]++ [^ ]++) ?[^ ]*+ ?")
    shifted_texts = (concat(lit("\n " * shift), spaced) for shift in range(3))
    four_grams = concat(
        *(regexp_extract_all(text, four_gram_pattern, 1) for text in shifted_texts)
    )
    return bind_once(
        four_grams, lambda ngrams: size(array_distinct(ngrams)) < size(ngrams)
    )


def _build_ngrams(words: Column, width: int) -> Column:
    """Build word n-grams by recursively concatenating halves. `width` must be a power of two."""
    if width == 1:
        return words

    def concat_halves(halves: Column) -> Column:
        right_halves = F.slice(halves, width // 2 + 1, size(halves))
        ngrams = zip_with(halves, right_halves, lambda a, b: concat(a, lit(" "), b))
        return F.slice(ngrams, 1, size(right_halves))

    return bind_once(_build_ngrams(words, width // 2), concat_halves)
