"""The relations that reports select from: facts joined to their location dimensions.

| Relation | One row per |
| --- | --- |
| `cases`, `mobility` | fact and location with the same key |
| `us_cases` | case fact and US location with the same key, split into county and state |
| `counties` | county fact, state matching its state code and name matching its county code |
| `covered_days` | date and state present in the county feed |

They are built from a warehouse or directly from the feeds, with the same SQL at any data volume.
Spark broadcasts small dimensions. For larger ones, mobility and county facts are shuffled once per
dimension, with hot keys salted across many tasks. Stored case facts are pre-aggregated by key and
date before any join, since all counties of a state share one key.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from epiloom.functions.places import CASE_FEED_US
from epiloom.operators.joins import MAX_SALT_BUCKETS, ROWS_PER_SALT_BUCKET
from epiloom.operators.reuse import materialize
from epiloom.plans import tables
from epiloom.plans.tables import (
    expand_state_codes,
    harmonize_countries,
    split_us_places,
)
from epiloom.session import run_concurrently
from epiloom.sources.feeds import read_feed, rename_mobility_measures
from epiloom.sources.schemas import CASE_COUNTS, FEED_SCHEMAS
from epiloom.sources.warehouse import Warehouse

# Maximum number of hot keys to salt per fact table. Every row is looked up in this list of keys.
MAX_SALTED_KEYS = 64

# Each state is a large share of the county feed, so all states are salted into this many buckets.
STATE_SALT_BUCKETS = 256

# Text keys shared by several locations are rare, so they can all be salted into this many buckets.
KEY_COLLISION_SALT_BUCKETS = 16

# Stored facts have no names to filter on, so reports filter by key using a bitmap of this size.
BITMAP_FILTER_BITS = 2**20

# The row index within a file distinguishes exact duplicates and is stable across task retries.
FILE_POSITION = "_metadata.row_index AS file_position"

CASE_SUMS = ", ".join(f"sum({count}) AS {count}" for count in CASE_COUNTS)

# A predicate on the unhashed text of a location key.
TextFilter = Callable[[Column], Column]


class Feeds(NamedTuple):
    """A directory of raw feeds, used as a report source instead of a warehouse."""

    spark: SparkSession
    data_dir: str


def _salt_bucket_count_sql(key: str, counts_sql: str) -> str:
    """Build SQL for a key's salt bucket count, which is 1 unless it is a top key by `feed_rows`."""
    hot_keys_sql = f"""
        SELECT {key}, least(sum(feed_rows) div {ROWS_PER_SALT_BUCKET}, {MAX_SALT_BUCKETS}) AS slices
        FROM {counts_sql} WHERE {key} IS NOT NULL GROUP BY {key} HAVING slices > 1
        ORDER BY sum(feed_rows) DESC, {key} LIMIT {MAX_SALTED_KEYS}"""
    bucket_map_sql = (
        f"SELECT map_from_entries(collect_list(({key}, slices))) FROM ({hot_keys_sql})"
    )
    return f"coalesce(try_element_at(({bucket_map_sql}), {key}), 1)"


def _salted_join_sql(fact: str, dimension: str, join_key: str, num_buckets: str) -> str:
    """Build SQL for a salted join that replicates each dimension row once per salt bucket."""
    # A non-nullable salt keeps the optimizer from duplicating its subquery in null checks.
    return f"""(
        SELECT * EXCEPT (slice)
        FROM (SELECT *, coalesce(pmod(hash(file_position), {num_buckets}), 0) AS slice FROM {fact})
        JOIN (SELECT *, explode(sequence(0, {num_buckets} - 1)) AS slice FROM {dimension})
        USING ({join_key}, slice))"""


def _bitmap_filter_sql(fact: str, key: str, keys_sql: str) -> str:
    """Build SQL to filter facts by a fixed-size bitmap of keys. False positives are possible."""
    bitmap = f"""
        SELECT sort_array(collect_list((word, bits))).bits
        FROM (
            SELECT word, bit_or(bits) AS bits
            FROM (
                SELECT id AS word, 0L AS bits FROM range(0, {BITMAP_FILTER_BITS // 64}, 1, 1)
                UNION ALL
                SELECT pmod(id, {BITMAP_FILTER_BITS}) div 64, shiftleft(1L, int(pmod(id, 64)))
                FROM ({keys_sql}) AS marks (id) WHERE id IS NOT NULL)
            GROUP BY word)"""
    word = f"({bitmap})[int(pmod({key}, {BITMAP_FILTER_BITS}) div 64)]"
    return f"(SELECT * FROM {fact} WHERE getbit({word}, int(pmod({key}, 64))) = 1)"


_CASES = f"""(
    SELECT * FROM (
        SELECT location_id, date, {CASE_SUMS} FROM {{kept_facts}} GROUP BY location_id, date
    ) JOIN {{places}} ON location_id = id)"""
_MOBILITY = _salted_join_sql(
    "{kept_facts}",
    "(SELECT id AS location_id, * EXCEPT (id) FROM {places})",
    "location_id",
    _salt_bucket_count_sql("location_id", "{counts}"),
)
_COUNTIES = _salted_join_sql(
    _salted_join_sql(
        "{kept_facts}", "{places}", "state_fips_code", str(STATE_SALT_BUCKETS)
    ),
    "{names}",
    "county_fips_code",
    _salt_bucket_count_sql("county_fips_code", "{counts}"),
)
_COVERED_DAYS = """(
    SELECT date, state
    FROM (SELECT DISTINCT date, state_fips_code FROM {fact})
    JOIN {places} USING (state_fips_code))"""


class StoredRelation(NamedTuple):
    """A relation's SQL template, its tables by placeholder, and its (fact, dimension) join keys."""

    query: str
    tables: dict[str, str]
    keys: tuple[str, str] = ("location_id", "id")


_BY_STATE = {"fact": tables.COUNTY_FACT, "places": tables.STATE_DIM_CLEAN}
_CASE_FACT = {"fact": tables.CASE_FACT}

STORED_RELATIONS = {
    "cases": StoredRelation(
        _CASES, _CASE_FACT | {"places": tables.CASE_LOCATION_CLEAN}
    ),
    "us_cases": StoredRelation(
        _CASES, _CASE_FACT | {"places": tables.CASE_US_LOCATION_CLEAN}
    ),
    "mobility": StoredRelation(
        _MOBILITY, {"fact": tables.MOBILITY_FACT, "places": tables.MOBILITY_LOCATION}
    ),
    "counties": StoredRelation(
        _COUNTIES,
        _BY_STATE | {"names": tables.COUNTY_DIM},
        ("state_fips_code", "state_fips_code"),
    ),
    "covered_days": StoredRelation(_COVERED_DAYS, _BY_STATE),
}


def build_warehouse_sql(
    warehouse: Warehouse, relation: str, wanted: str | None = None
) -> str:
    """Build a relation's SQL from catalog tables only, so that it can be used in a view.

    `wanted` is an optional predicate on the location dimension. Most facts for non-matching
    locations are filtered out as they are read, but some may remain.
    """
    query, source_tables, (fact_key, dim_key) = STORED_RELATIONS[relation]
    sql_names = {
        placeholder: warehouse.sql_name(table)
        for placeholder, table in source_tables.items()
    }
    facts_sql = f"(SELECT *, {FILE_POSITION} FROM {sql_names['fact']})"
    if wanted:
        keys_sql = f"SELECT {dim_key} FROM {sql_names['places']} WHERE {wanted}"
        facts_sql = _bitmap_filter_sql(facts_sql, fact_key, keys_sql)
    counts_sql = f"(SELECT *, 1 AS feed_rows FROM {sql_names['fact']})"
    return query.format(**sql_names, kept_facts=facts_sql, counts=counts_sql)


def over_feeds(
    feeds: Feeds, relation: str, wanted: TextFilter | None = None
) -> DataFrame:
    """Compute a relation from the raw feeds, for location text keys matching `wanted`.

    The filter applies to the text key rather than a row's own names, since a row also counts toward
    other locations with the same key. Reports never expose the key, so it is left unhashed.
    """
    spark, data_dir = feeds

    def read_with_position(name: str) -> DataFrame:
        return read_feed(spark, data_dir, name).selectExpr(
            *FEED_SCHEMAS[name].names, FILE_POSITION
        )

    if relation == "mobility":
        keyed_df = tables.with_mobility_key(
            rename_mobility_measures(read_with_position("mobility_raw")),
            tables.text_key,
        )
        return _expand_key_collisions(keyed_df, tables.MOBILITY_NAMES, wanted)
    if relation in ("cases", "us_cases"):
        keyed_df = tables.with_case_key(read_with_position("case_raw"), tables.text_key)
        if relation == "cases":
            return harmonize_countries(
                _expand_key_collisions(keyed_df, tables.CASE_NAMES, wanted)
            )
        named_facts = _expand_key_collisions(
            keyed_df, tables.CASE_NAMES, lambda key: key.endswith(CASE_FEED_US)
        )
        return split_us_places(
            named_facts.filter(col("country_region") == CASE_FEED_US)
        )

    county_df = read_with_position("county_raw")
    fact_df = tables.county_facts(county_df, "file_position")
    states_df = expand_state_codes(tables.states(county_df))
    if relation == "covered_days":
        return spark.sql(_COVERED_DAYS, fact=fact_df, places=states_df)
    # Materialize the dimensions so Spark knows their size and shuffles the facts only if needed.
    named_facts = tables.county_facts(county_df, "county_name").groupBy(
        "county_fips_code", "county_name"
    )
    counts_df = named_facts.agg(F.count("*").alias("feed_rows"))
    states_df, counts_df = run_concurrently(
        spark, partial(materialize, states_df), partial(materialize, counts_df)
    )
    return spark.sql(
        _COUNTIES,
        kept_facts=fact_df,
        places=states_df,
        names=counts_df,
        counts=counts_df,
    )


def _expand_key_collisions(
    keyed_df: DataFrame, name_cols: tuple[str, ...], wanted: TextFilter | None
) -> DataFrame:
    """Return each feed row once per location that shares its text key.

    Rows already carry their own location, so only the rare colliding keys need a join. These are
    materialized so Spark knows they are few, whatever the location count, and skips a feed shuffle.
    """
    df = keyed_df.withColumnRenamed("id", "location_id").filter(
        "country_region IS NOT NULL"
    )
    df = df.filter(wanted(col("location_id"))) if wanted else df
    location_struct = f"struct({', '.join(name_cols)})"
    locations_df = df.select("location_id", *name_cols).distinct()
    counts_df = locations_df.selectExpr(
        "*", "count(*) OVER (PARTITION BY location_id) AS places"
    )
    collisions_df = materialize(
        counts_df.filter("places > 1").selectExpr(
            "location_id", f"{location_struct} AS place"
        )
    )

    salted_df = df.selectExpr(
        "*", f"pmod(hash(file_position), {KEY_COLLISION_SALT_BUCKETS}) AS slice"
    )
    replicated_df = collisions_df.selectExpr(
        "*", f"explode(sequence(0, {KEY_COLLISION_SALT_BUCKETS - 1})) AS slice"
    )
    return salted_df.join(replicated_df, ["location_id", "slice"], "left").withColumns(
        {name: expr(f"if(place IS NULL, {name}, place.{name})") for name in name_cols}
    )
