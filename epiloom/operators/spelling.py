"""Fuzzy name matching within an edit distance of two, without a cross join.

Each name on both sides gets a set of signatures (blocking keys) such that names within the distance
always share one. Edit distance is computed only for candidate pairs that join on a signature. There
are no false negatives.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    levenshtein,
    lit,
    overlay,
    sequence,
    struct,
    xxhash64,
)

from epiloom.operators.reuse import materialize, materialize_with_metric

MAX_EDIT_DISTANCE = 2

# A name has about this factor times its squared length in deletion variants. If more names than
# that share a segment on both sides, such as a common suffix, deletion signatures are cheaper.
SEGMENT_SKEW_FACTOR = 0.5

# Names up to this length use deletion signatures, whose number grows quadratically with length.
# Longer names are selective enough to be matched by whole segments.
_SHORT_NAME_LENGTH = 32
_NUM_SEGMENTS = MAX_EDIT_DISTANCE + 1


def fuzzy_match_names(
    queries: DataFrame,
    reference: DataFrame,
    within: Sequence[str],
    label_col: str,
    skew_factor: float = SEGMENT_SKEW_FACTOR,
) -> DataFrame:
    """Label each query `name` from the closest reference `name` in the same `within` group.

    The result has the `within` columns, `name`, `label_col` and the Levenshtein `distance`. Ties go
    to the smallest label, and names with no match within two edits are dropped. Both inputs are
    scanned several times.
    """
    keys, length = [*within, "name"], F.length("name")
    reference = reference.groupBy(*keys).agg(F.min(label_col).alias(label_col))
    queries = queries.select(*keys).distinct()
    exact_matches = queries.join(reference, keys).withColumn("distance", lit(0))

    unmatched, max_length = materialize_with_metric(
        queries.join(reference, keys, "left_anti"), F.max(length)
    )
    probes = _build_deletion_signatures(unmatched.filter(length <= _SHORT_NAME_LENGTH))
    index = _build_deletion_signatures(
        reference.filter(length <= _SHORT_NAME_LENGTH + MAX_EDIT_DISTANCE)
    )
    if (max_length or 0) > _SHORT_NAME_LENGTH:
        long_probes, long_index = _build_long_name_signatures(
            unmatched, reference, within, skew_factor
        )
        probes = probes.unionByName(long_probes)
        index = index.unionByName(long_index)
    # Force a sort-merge join: the planner estimates one row per name, so a broadcast is unsafe.
    fuzzy_matches = (
        probes.hint("merge")
        .join(index.withColumnRenamed("name", "known_name"), [*within, "signature"])
        .withColumn("distance", levenshtein("name", "known_name", MAX_EDIT_DISTANCE))
        .filter(col("distance") >= 0)
        .groupBy(*keys)
        .agg(F.min(struct("distance", label_col)).alias("best"))
    )
    return exact_matches.unionByName(fuzzy_matches.select(*keys, "best.*"))


def _build_long_name_signatures(
    unmatched: DataFrame,
    reference: DataFrame,
    within: Sequence[str],
    skew_factor: float,
) -> tuple[DataFrame, DataFrame]:
    """Build segment signatures for long names, replacing skewed ones with deletion signatures."""
    length = F.length("name")
    join_keys = [*within, "signature"]
    probes = _build_shifted_segment_signatures(
        unmatched.filter(length > _SHORT_NAME_LENGTH)
    )
    index = _build_segment_signatures(
        reference.filter(length > _SHORT_NAME_LENGTH - MAX_EDIT_DISTANCE)
    )
    is_skewed = (count("*") > skew_factor * F.max(length) ** 2).alias("is_crowd")
    skewed_probe_keys, skewed_index_keys = (
        signatures.groupBy(*join_keys).agg(is_skewed).filter("is_crowd")
        for signatures in (probes, index)
    )
    skewed_keys = materialize(skewed_probe_keys.intersect(skewed_index_keys))

    def replace_skewed_signatures(signatures: DataFrame) -> DataFrame:
        skewed_names = (
            signatures.join(skewed_keys, join_keys, "left_semi")
            .drop("signature")
            .distinct()
        )
        return signatures.join(skewed_keys, join_keys, "left_anti").unionByName(
            _build_deletion_signatures(skewed_names)
        )

    return replace_skewed_signatures(probes), replace_skewed_signatures(index)


def _explode_range(first: Column | int, last: Column | int) -> Column:
    return explode(sequence(lit(first), lit(last)))


def _build_deletion_signatures(names: DataFrame) -> DataFrame:
    """Build a signature for every variant of a name with up to two characters deleted."""
    variant = col("rest")
    position = col("position")
    variants = names.withColumns({"rest": col("name"), "position": lit(1)})
    for _ in range(MAX_EDIT_DISTANCE):
        # Deletions are applied left to right; the position just past the end is a no-op.
        variants = variants.withColumn(
            "position", _explode_range(position, F.length(variant) + 1)
        )
        variants = variants.withColumn("rest", overlay(variant, lit(""), position, 1))
    return variants.select(*names.columns, xxhash64(variant).alias("signature"))


def _build_segment_signatures(names: DataFrame) -> DataFrame:
    """Build a signature for each of a name's three segments. Two edits leave at least one intact."""
    segments = names.withColumn("segment", _explode_range(0, _NUM_SEGMENTS - 1))
    return segments.select(*names.columns, _segment_signature(F.length("name"), lit(0)))


def _build_shifted_segment_signatures(names: DataFrame) -> DataFrame:
    """Build a signature for every substring that could be an intact segment of a matching name."""
    segments = (
        names.withColumn("segment", _explode_range(0, _NUM_SEGMENTS - 1))
        .withColumn("longer_by", _explode_range(-MAX_EDIT_DISTANCE, MAX_EDIT_DISTANCE))
        .withColumn("shift", _explode_range(-MAX_EDIT_DISTANCE, MAX_EDIT_DISTANCE))
    )
    signature = _segment_signature(F.length("name") + col("longer_by"), col("shift"))
    return segments.select(*names.columns, signature)


def _segment_signature(reference_length: Column, shift: Column) -> Column:
    segment = col("segment")
    start, end = (
        (reference_length * boundary / _NUM_SEGMENTS).cast("int")
        for boundary in (segment, segment + 1)
    )
    substring = col("name").substr(start + shift + 1, end - start)
    return xxhash64(reference_length, segment, substring).alias("signature")
