"""The standard reports, each defined once in Spark SQL.

The same definition runs as a DataFrame over warehouse tables, their summaries or the raw feeds, and
is published as a catalog view. See `relations` for the relations it selects from.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import partial
from string import Formatter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame

from epiloom.functions.places import CASE_FEED_US, UNITED_STATES
from epiloom.reports.relations import (
    CASE_SUMS,
    STORED_RELATIONS,
    Feeds,
    over_feeds,
    build_warehouse_sql,
)
from epiloom.reports.summaries import POOLED_MEANS, Summaries
from epiloom.session import run_concurrently
from epiloom.sources.external_tables import to_sql_literal
from epiloom.sources.schemas import MOBILITY_MEASURES
from epiloom.sources.warehouse import Warehouse

DEFAULT_COUNTRY = UNITED_STATES
DEFAULT_COUNTRY_CODE = "US"
DEFAULT_STATE, DEFAULT_STATE_CODE = "Texas", "TX"

Source = Warehouse | Summaries | Feeds

# Country, region and district rows are weighted equally in these means.
_ROW_MEANS = ", ".join(f"avg({name}) AS {name}" for name in MOBILITY_MEASURES)


class PlaceFilter(NamedTuple):
    """A report's location filter, in two forms so that facts can be filtered before any join.

    `where` is a SQL predicate on the location name columns. `text` builds the predicate it implies
    on the text key (the concatenated names), given that column and the report's parameters.
    """

    where: str
    text: Callable[..., Column] | None = None


@dataclass(frozen=True)
class Report:
    """A query template with `{placeholders}` for relations and parameters, and its sort order."""

    query: str
    order: str
    defaults: Mapping[str, str] = field(default_factory=dict)
    places: Mapping[str, PlaceFilter] = field(default_factory=dict)
    lists_facts: bool = False

    @property
    def tables(self) -> set[str]:
        """The warehouse tables that the report reads."""
        return {
            table
            for name in self._relations
            for table in STORED_RELATIONS[name][1].values()
        }

    def history(self, source: Source, **parameters: str) -> DataFrame:
        """Return all rows of the report, unsorted."""
        return self._run(self.query, source, parameters)

    def listing(self, source: Source, **parameters: str) -> DataFrame:
        """Return all rows of the report, sorted."""
        return self._run(self._sorted_query, source, parameters)

    def latest(self, source: Source, rows: int, **parameters: str) -> DataFrame:
        """Return the sorted report, latest date first, limited to `rows` rows."""
        return self._run(f"{self._sorted_query} LIMIT {rows:d}", source, parameters)

    def view_query(self, warehouse: Warehouse, **parameters: str) -> str:
        """Return the SQL for a view of the sorted report over the warehouse's attached tables."""
        return self._over_warehouse(self._sorted_query, warehouse, parameters)

    def condition(self, relation: str, **parameters: str) -> str:
        """Return the SQL predicate that the report uses to filter a relation's locations."""
        return self.places[relation].where.format(**self._literals(parameters))

    @property
    def _relations(self) -> list[str]:
        return sorted(
            {name for _, name, _, _ in Formatter().parse(self.query)}
            & STORED_RELATIONS.keys()
        )

    @property
    def _sorted_query(self) -> str:
        # Break ties to avoid skew: equal sort keys go to one task, and duplicates are unbounded.
        return (
            f"{self.query} ORDER BY {self.order}" + ", file_position" * self.lists_facts
        )

    def _over_warehouse(
        self, query: str, warehouse: Warehouse, parameters: dict[str, str]
    ) -> str:
        predicates = {name: self.condition(name, **parameters) for name in self.places}
        relations = {
            n: build_warehouse_sql(warehouse, n, predicates.get(n))
            for n in self._relations
        }
        return query.format(**relations, **self._literals(parameters), means=_ROW_MEANS)

    def _run(self, query: str, source: Source, parameters: dict[str, str]) -> DataFrame:
        if isinstance(source, Warehouse):
            source.attach_all(self.tables)
            return source.spark.sql(self._over_warehouse(query, source, parameters))
        values = self._values(parameters)
        names = self._relations
        if isinstance(source, Summaries):
            if parameters:
                raise TypeError(
                    "summaries lack most regions, so they take no parameters"
                )
            relations = {name: source.relations[name] for name in names}
            means = POOLED_MEANS
        else:
            relations = self._over_feeds(source, values)
            means = _ROW_MEANS
        # Spark itself binds the DataFrames to `{name}` and the parameters to `:name`.
        markers = {name: f"{{{name}}}" for name in names} | {
            name: f":{name}" for name in values
        }
        return source.spark.sql(
            query.format(**markers, means=means), values, **relations
        )

    def _over_feeds(
        self, feeds: Feeds, values: Mapping[str, str]
    ) -> dict[str, DataFrame]:
        key_filters = {
            name: partial(predicate, **values)
            for name, (_, predicate) in self.places.items()
            if predicate
        }
        builders = (
            partial(over_feeds, feeds, name, key_filters.get(name))
            for name in self._relations
        )
        return dict(zip(self._relations, run_concurrently(feeds.spark, *builders)))

    def _literals(self, parameters: Mapping[str, str]) -> dict[str, str]:
        return {
            name: to_sql_literal(value)
            for name, value in self._values(parameters).items()
        }

    def _values(self, parameters: Mapping[str, str]) -> dict[str, str]:
        if unknown := parameters.keys() - self.defaults.keys():
            raise TypeError(f"the report has no parameter {', '.join(sorted(unknown))}")
        return {**self.defaults, **parameters}


def _ends_with_country(text: Column, country: str, **_others: str) -> Column:
    return text.endswith(country) | (
        text.endswith(CASE_FEED_US) & (country == UNITED_STATES)
    )


_IN_COUNTRY = PlaceFilter("country_region = {country}", _ends_with_country)
_WITH_COUNTRY_CODE = PlaceFilter("country_region_code = {code}")
_IN_REGION = PlaceFilter(
    "sub_region_1 = {state}", lambda text, state: text.startswith(state)
)

# Early US rows hold a city name and state code, so match the code anywhere in the location name.
_MATCHES_STATE = PlaceFilter(
    "province_state = {state} OR contains(province_state, {code})",
    lambda text, state, code: text.startswith(state) | text.contains(code),
)

# Depending on the source, means are computed from individual rows or pooled from sums and counts.
_MOBILITY_MEANS = "{means}"

_CASES = "{cases}"
_US_CASES = "{us_cases}"
_MOBILITY = "{mobility}"

PLACE_CASES = Report(
    f"""
    SELECT date, country_region, province_state, {CASE_SUMS}
    FROM {_CASES}
    GROUP BY location_id, date, country_region, province_state
    """,
    order="date DESC, country_region, province_state",
)

WORLD_CASES = Report(
    f"SELECT date, country_region, {CASE_SUMS} FROM {_CASES} GROUP BY date, country_region",
    order="date DESC, country_region",
)

WORLD_MOBILITY = Report(
    f"""
    SELECT date, country_region, {_MOBILITY_MEANS}
    FROM {_MOBILITY}
    GROUP BY date, country_region
    """,
    order="date DESC, country_region",
)

# Uses country-level rows only; sub-region rows are excluded.
NATIONWIDE_MOBILITY = Report(
    f"""
    SELECT date, country_region, {_MOBILITY_MEANS}
    FROM {_MOBILITY}
    WHERE sub_region_1 IS NULL AND sub_region_2 IS NULL AND date IS NOT NULL
    GROUP BY date, country_region
    """,
    order="date DESC, country_region",
)

MOBILITY_BY_COUNTRY_CODE = Report(
    f"""
    SELECT date, country_region_code, country_region, {_MOBILITY_MEANS}
    FROM {_MOBILITY}
    GROUP BY date, country_region_code, country_region
    """,
    order="date DESC, country_region, country_region_code",
)

# Aggregate each feed by country before the join; joining facts would fan out and inflate the sums.
WORLD_CROSS = Report(
    f"""
    SELECT date, country_region, confirmed, workplaces, residential
    FROM ({WORLD_CASES.query}) JOIN ({WORLD_MOBILITY.query}) USING (date, country_region)
    """,
    order="date DESC, country_region",
)

# As above, except that a country with two codes in the mobility feed gets a row for each.
WORLD_CROSS_BY_CODE = Report(
    f"""
    SELECT date, country_region, confirmed, workplaces, residential
    FROM ({WORLD_CASES.query}) JOIN ({MOBILITY_BY_COUNTRY_CODE.query}) USING (date, country_region)
    """,
    order="date DESC, country_region, workplaces, residential",
)

COUNTRY_CASES = Report(
    f"SELECT date, {CASE_SUMS} FROM {_CASES} WHERE {_IN_COUNTRY.where} GROUP BY date",
    order="date DESC",
    defaults={"country": DEFAULT_COUNTRY},
    places={"cases": _IN_COUNTRY},
)

COUNTRY_MOBILITY = Report(
    f"""
    SELECT date, {_MOBILITY_MEANS}
    FROM {_MOBILITY}
    WHERE {_WITH_COUNTRY_CODE.where}
    GROUP BY date
    """,
    order="date DESC",
    defaults={"code": DEFAULT_COUNTRY_CODE},
    places={"mobility": _WITH_COUNTRY_CODE},
)

COUNTRY_CROSS = Report(
    f"SELECT * FROM ({COUNTRY_CASES.query}) JOIN ({COUNTRY_MOBILITY.query}) USING (date)",
    order="date DESC",
    defaults={**COUNTRY_CASES.defaults, **COUNTRY_MOBILITY.defaults},
    places={**COUNTRY_CASES.places, **COUNTRY_MOBILITY.places},
)

# All measures come from the case feed; the county feed only filters the states and dates.
US_CASES_BY_STATE = Report(
    f"""
    SELECT *
    FROM (
        SELECT date, province_state AS state, sum(confirmed) AS confirmed, sum(deaths) AS deaths
        FROM {_US_CASES}
        GROUP BY date, province_state
    ) LEFT SEMI JOIN {{covered_days}} USING (date, state)
    """,
    order="date DESC, state",
    places={"us_cases": PlaceFilter("province_state IS NOT NULL")},
)

STATE_CASES = Report(
    f"""
    SELECT date, {CASE_SUMS}
    FROM {_CASES}
    WHERE {_MATCHES_STATE.where}
    GROUP BY date
    """,
    order="date DESC",
    defaults={"state": DEFAULT_STATE, "code": DEFAULT_STATE_CODE},
    places={"cases": _MATCHES_STATE},
)

# Same-named regions in different countries are grouped separately, so a date can appear twice.
STATE_MOBILITY = Report(
    f"""
    SELECT date, {_MOBILITY_MEANS}
    FROM {_MOBILITY}
    WHERE {_IN_REGION.where}
    GROUP BY date, country_region
    """,
    order=f"date DESC, {', '.join(MOBILITY_MEASURES)}",
    defaults={"state": DEFAULT_STATE},
    places={"mobility": _IN_REGION},
)

STATE_COUNTY_ROWS = Report(
    """
    SELECT date, county_name AS county, confirmed_cases AS confirmed, deaths, file_position
    FROM {counties}
    WHERE state = {state}
    """,
    order="date DESC, county, confirmed, deaths",
    defaults={"state": DEFAULT_STATE},
    places={"counties": PlaceFilter("state = {state}")},
)

STATE_CASES_BY_COUNTY = Report(
    f"SELECT date, county, confirmed, deaths FROM ({STATE_COUNTY_ROWS.query})",
    order=STATE_COUNTY_ROWS.order,
    defaults=STATE_COUNTY_ROWS.defaults,
    places=STATE_COUNTY_ROWS.places,
    lists_facts=True,
)

CASE_FEED_BY_COUNTY = Report(
    """
    SELECT date, city_county AS county, sum(confirmed) AS case_confirmed, sum(deaths) AS case_deaths
    FROM {us_cases}
    WHERE province_state = {state}
    GROUP BY date, city_county
    """,
    order="date DESC, county",
    defaults={"state": DEFAULT_STATE},
)
