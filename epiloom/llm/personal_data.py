"""Redact PII, and the terms that disclose it, using only built-in Spark functions.

The protected entities are the addresses and numbers matched by `BASE_RULES`. Masking them is not
enough when a name or place almost always co-occurs with one entity. Following Sánchez and Batet
(2016, "C-sanitized"), a term t discloses an entity c if

    PMI(c; t) >= disclosure * IC(c),   that is   log(P(c | t) / P(c)) >= -disclosure * log P(c),

with probabilities estimated over all documents. A disclosing term is replaced by its generalisation
if that is non-disclosing, and removed otherwise.

Each entity is scored against every term it co-occurs with. A single co-occurrence may be chance, so
it is down-weighted in P(c | t) relative to the documents that contain the term without the entity.
A term that occurs nowhere else still fully discloses the entity.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    any_value,
    array,
    array_compact,
    array_distinct,
    array_union,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    get,
    greatest,
    inline,
    left,
    length,
    lit,
    log,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    upper,
    when,
    xxhash64,
)

from epiloom.llm.documents import (
    restore_passthrough_columns,
    text_or_empty,
    nest_passthrough_columns,
)
from epiloom.llm.spans import (
    SPANS_TYPE,
    RegexRule,
    find,
    find_spans,
    bind_once,
    empty_spans,
    rewrite,
    prefix_scan,
)
from epiloom.operators.joins import salted_join
from epiloom.operators.reuse import materialize, working_tables

# Minimum fraction of an entity's information content that a term must disclose to be redacted.
DISCLOSURE_THRESHOLD = 0.9

# Discounted count used when a term and an entity co-occur in exactly one document.
SINGLE_COOCCURRENCE_WEIGHT = 0.5

GENERALISED, REMOVED = "generalised", "removed"

_TERM_RULE = RegexRule("term", r"\p{L}{3,}")
_OCTET_PATTERN = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, idx: Column) -> Column:
        product = digit.cast("int") * (idx % 2 + 1)
        return when(product > 9, product - 9).otherwise(product)

    weighted_digits = transform(split(reverse(digits), ""), weight_digit)
    checksum = aggregate(weighted_digits, lit(0), lambda acc, term: acc + term)
    return length(digits).between(12, 19) & (checksum % 10 == 0)


# Lookbehinds and possessive quantifiers keep time linear and stack depth bounded; matches are unchanged.
BASE_RULES = [
    RegexRule(
        "email",
        r"(?:\G|(?<![\w.%+-]))[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        clue="@",
    ),
    RegexRule(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        lambda value: value.rlike(rf"^{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}$"),
    ),
    RegexRule(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        lambda value: bind_once(_extract_digits(value), _passes_luhn),
    ),
    RegexRule(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(9, 15),
        clue="+",
    ),
]


def abbreviation(term: Column) -> Column:
    """Generalise a term to its first two letters, a prefix shared by many other terms."""
    return concat(left(term, lit(2)), lit("…"))


def redact_pii(
    docs: DataFrame,
    disclosure: float = DISCLOSURE_THRESHOLD,
    generalise: Callable[[Column], Column] = abbreviation,
) -> DataFrame:
    """Redact PII in `text` and add the changed `spans`, replacing any existing `spans` column.

    Each entity is replaced by its kind in brackets. A disclosing term is redacted only in texts
    that contain the entity, so texts without PII never change. `generalise` maps a lowercase term
    to a broader one, or to null if there is none.

    Null and empty texts are returned unchanged, with no spans. Every row counts as a document
    regardless of its other columns, and identical texts get identical results.
    """
    hashed_df = nest_passthrough_columns(
        docs, unhex(sha2(text_or_empty(), 256)).alias("digest")
    )
    with working_tables(docs.sparkSession) as retain:
        pii_texts_df = materialize(_find_texts_with_entities(hashed_df))
        mentions_df = materialize(_extract_entity_mentions(pii_texts_df))
        cooccurrences_df = _build_cooccurrences(pii_texts_df, mentions_df, generalise)
        disclosing_pairs_df = materialize(
            _find_disclosing_pairs(cooccurrences_df, hashed_df, disclosure, generalise)
        )
        term_spans_df = _find_disclosing_term_spans(
            cooccurrences_df, disclosing_pairs_df
        )
        spans = sort_array(concat("spans", coalesce("added", empty_spans())))
        spans = bind_once(spans, _resolve_span_overlaps).alias("spans")
        spans_df = retain(
            pii_texts_df.join(term_spans_df, "digest", "left").select("digest", spans)
        )
    annotated_df = salted_join(
        hashed_df, spans_df, ["digest"], by=["row.doc_id"], how="left"
    )
    annotated_df = annotated_df.withColumn("spans", coalesce("spans", empty_spans()))

    def build_replacement(span: Column) -> Column:
        mask = concat(lit("["), upper(span["kind"]), lit("]"))
        generalisation = generalise(lower(span["value"]))
        return when(span["kind"] == GENERALISED, generalisation).otherwise(mask)

    redacted_text = rewrite(col("text"), col("spans"), build_replacement)
    return restore_passthrough_columns(
        annotated_df, docs, {"text": redacted_text, "spans": col("spans")}
    )


def _find_texts_with_entities(hashed_df: DataFrame) -> DataFrame:
    """Return `(digest, copies, text, spans)` for each distinct text that contains an entity."""
    # Use explode to drop texts without entities; a row filter would run the regex search twice.
    spans = F.filter(
        array(find_spans(text_or_empty(), BASE_RULES)),
        lambda matches: size(matches) > 0,
    )
    pii_texts_df = hashed_df.select("digest", "text", explode(spans).alias("spans"))
    agg_exprs = (any_value(name).alias(name) for name in ("text", "spans"))
    return pii_texts_df.groupBy("digest").agg(count("*").alias("copies"), *agg_exprs)


def _extract_entity_mentions(pii_texts_df: DataFrame) -> DataFrame:
    """Return `(digest, entity, entity_docs)` for each entity in each text.

    Entities that occur in exactly the same texts have identical statistics and share one id, so a
    directory of thousands of addresses is not paired with its terms thousands of times.
    """

    def build_entity_name(span: Column) -> Column:
        digits = when(
            span["kind"].isin("card", "phone"), _extract_digits(span["value"])
        )
        return concat_ws(":", span["kind"], coalesce(digits, lower(span["value"])))

    entity_names = explode(array_distinct(transform("spans", build_entity_name))).alias(
        "name"
    )
    mentions_df = pii_texts_df.select("digest", "copies", entity_names)
    entities_df = mentions_df.groupBy("name").agg(
        bit_xor(xxhash64("digest")).alias("entity"),
        F.sum("copies").alias("entity_docs"),
        count("*").alias("count"),
    )
    joined_df = salted_join(
        mentions_df, entities_df, ["name"], by=["digest"], counts=entities_df
    )
    return joined_df.select("digest", "entity", "entity_docs").distinct()


def _build_cooccurrences(
    pii_texts_df: DataFrame, mentions_df: DataFrame, generalise: Callable
) -> DataFrame:
    """Return one row per text with its `entities`, distinct `concepts` and the spans of its `terms`."""
    text_entities_df = mentions_df.groupBy("digest").agg(
        collect_list(struct("entity", "entity_docs")).alias("entities")
    )
    return pii_texts_df.join(text_entities_df, "digest").select(
        "digest",
        "copies",
        "entities",
        _extract_concept_keys(col("text"), generalise).alias("concepts"),
        transform(
            find(col("text"), _TERM_RULE, len(BASE_RULES)),
            lambda span: struct(
                span.alias("span"),
                _term_key(lower(span["value"])).alias("concept"),
                _generalisation_key(generalise(lower(span["value"]))).alias("broader"),
            ),
        ).alias("terms"),
    )


def _find_disclosing_pairs(
    cooccurrences_df: DataFrame,
    hashed_df: DataFrame,
    disclosure: float,
    generalise: Callable,
) -> DataFrame:
    """Return the `(entity, concept)` pairs where a term or generalisation discloses the entity."""
    pair_counts_df = materialize(
        cooccurrences_df.select("copies", "concepts", inline("entities"))
        .select("copies", "entity", "entity_docs", explode("concepts").alias("concept"))
        .groupBy("entity", "entity_docs", "concept")
        .agg(F.sum("copies").alias("shared_docs"))
    )
    concepts_df = hashed_df.select(
        explode(_extract_concept_keys(text_or_empty(), generalise)).alias("concept")
    )
    doc_frequencies_df = concepts_df.groupBy("concept").agg(
        count("*").alias("concept_docs")
    )
    information_content = log(hashed_df.count() / col("entity_docs"))
    shared_docs = col("shared_docs")
    weighted_count = when(shared_docs == 1, SINGLE_COOCCURRENCE_WEIGHT).otherwise(
        shared_docs
    )
    pmi = (
        log(weighted_count / (weighted_count + col("concept_docs") - shared_docs))
        + information_content
    )
    pair_stats_df = salted_join(
        pair_counts_df, doc_frequencies_df, ["concept"], by=["entity"]
    )
    return pair_stats_df.filter(
        (pmi > 0) & (pmi >= disclosure * information_content)
    ).select("entity", "concept")


def _find_disclosing_term_spans(
    cooccurrences_df: DataFrame, disclosing_pairs_df: DataFrame
) -> DataFrame:
    """Return `(digest, added)` with the spans of the terms that disclose an entity in each text."""
    pairs_df = cooccurrences_df.select(
        "digest", "concepts", explode("entities.entity").alias("entity")
    )
    pairs_df = pairs_df.select("digest", "entity", explode("concepts").alias("concept"))
    unsafe_concepts_df = salted_join(
        pairs_df, disclosing_pairs_df, ["entity", "concept"], by=["digest"]
    )
    unsafe_concepts_df = materialize(
        unsafe_concepts_df.select("digest", "concept").distinct()
    )
    unsafe_broader_df = unsafe_concepts_df.withColumnRenamed(
        "concept", "broader"
    ).withColumn("risky", lit(True))
    can_generalise = col("broader").isNotNull() & col("risky").isNull()
    span = col("span").withField(
        "kind", when(can_generalise, GENERALISED).otherwise(REMOVED)
    )
    return (
        cooccurrences_df.join(unsafe_concepts_df, "digest", "left_semi")
        .select("digest", inline("terms"))
        .join(unsafe_concepts_df, ["digest", "concept"])
        .join(unsafe_broader_df, ["digest", "broader"], "left")
        .groupBy("digest")
        .agg(collect_list(span).cast(SPANS_TYPE).alias("added"))
    )


def _resolve_span_overlaps(spans: Column) -> Column:
    """Drop terms contained in an entity and truncate those running into one; `spans` must be sorted."""

    def resolve_span(span: Column, prev_max_end: Column, next_start: Column) -> Column:
        prefix = left(span["value"], next_start - span["start"])
        truncated_span = span.withField("end", next_start).withField("value", prefix)
        return (
            when(~span["kind"].isin(GENERALISED, REMOVED), span)
            .when(span["end"] <= prev_max_end, None)
            .when(
                next_start < span["end"], truncated_span.withField("kind", lit(REMOVED))
            )
            .otherwise(span)
        )

    def resolve_all(max_ends: Column) -> Column:
        return transform(
            spans,
            lambda span, idx: resolve_span(
                span, get(max_ends, idx - 1), get(spans, idx + 1)["start"]
            ),
        )

    return array_compact(bind_once(prefix_scan(spans["end"], greatest), resolve_all))


def _extract_concept_keys(text: Column, generalise: Callable) -> Column:
    """Return the hash keys of a text's distinct terms and their generalisations."""

    def build_keys(terms: Column) -> Column:
        generalisations = array_distinct(
            transform(terms, lambda term: generalise(term))
        )
        generalisation_keys = array_compact(
            transform(generalisations, _generalisation_key)
        )
        return array_union(transform(terms, _term_key), generalisation_keys)

    raw_terms = array_distinct(regexp_extract_all(text, lit(_TERM_RULE.pattern), 0))
    return bind_once(transform(raw_terms, lambda term: lower(term)), build_keys)


def _term_key(term: Column) -> Column:
    return xxhash64(term)


def _generalisation_key(generalisation: Column) -> Column:
    """Hash a generalisation to a key distinct from that of an identical term; null stays null."""
    return when(generalisation.isNotNull(), xxhash64(lit(1), generalisation))
