"""Small test feeds. All locations, figures and invalid values are synthetic."""

import datetime
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from epiloom.sources.schemas import FEED_SCHEMAS, MOBILITY_COLUMNS, MOBILITY_RAW

HEADER = ",".join(MOBILITY_RAW.names)


def day(offset: int) -> datetime.date:
    """Return the date `offset` days after Sunday, 2020-03-01."""
    return datetime.date(2020, 3, 1) + datetime.timedelta(days=offset)


def make_timestamp(days: float) -> datetime.datetime:
    """Return 2020-03-01 00:00 UTC plus `days`, which may be fractional."""
    return datetime.datetime(
        2020, 3, 1, tzinfo=datetime.timezone.utc
    ) + datetime.timedelta(days)


def case_row(province, country, date, confirmed=None, **extra_fields) -> dict:
    location = {"province_state": province, "country_region": country}
    return {**location, "date": date, "confirmed": confirmed, **extra_fields}


def county_row(
    code, name, state, state_code, date, confirmed=None, deaths=None
) -> dict:
    values = code, name, state, state_code, date, confirmed, deaths
    return dict(zip(FEED_SCHEMAS["county_raw"].names, values))


def mobility_row(code, country, region, district, date, **measures) -> dict:
    key_fields = dict(zip(MOBILITY_RAW.names, (code, country, region, district, date)))
    return key_fields | {
        MOBILITY_COLUMNS[name]: value for name, value in measures.items()
    }


def csv_lines(
    file_name: str, delivered_at: datetime.datetime, *lines: str
) -> list[dict]:
    return [
        {
            "file_name": file_name,
            "line_no": line_no,
            "delivered_at": delivered_at,
            "line_text": line,
        }
        for line_no, line in enumerate(lines, start=1)
    ]


def make_feed_table(feed: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(FEED_SCHEMAS[feed]))


def make_feed_df(spark: SparkSession, feed: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_feed_table(feed, rows))


def write_feeds(folder: Path, **feeds: list[dict]) -> str:
    """Write all five feeds to `folder` as Parquet, using empty tables for any not provided."""
    folder.mkdir(parents=True, exist_ok=True)
    for feed in FEED_SCHEMAS:
        table = make_feed_table(feed, feeds.get(feed, []))
        pq.write_table(table, folder / f"{feed}.parquet", row_group_size=2000)
    return str(folder)


# County name, state abbreviation, state name, state FIPS code, latitude and longitude. The last
# two pairs are neighbours across the antimeridian and across the pole.
_COUNTIES = [
    *(
        (f"Alder{'s' * n}", "TX", "Texas", "48", 30 + 0.06 * n, -97.0)
        for n in range(12)
    ),
    ("Bécan", "LA", "Louisiana", "22", 31.0, -92.0),
    ("Жарко", "LA", "Louisiana", "22", 31.0, -92.0),
    ("Long" * 12, "LA", "Louisiana", "22", 31.05, -92.05),
    ("West", "AK", "Alaska", "02", 52.0, 179.97),
    ("East", "AK", "Alaska", "02", 52.0, -179.97),
    ("Near", "NA", "National", "77", 89.97, 10.0),
    ("Far", "NA", "National", "77", 89.97, -170.0),
]
_EDGE_CASE_US_LOCATIONS = [
    *("Alder, TX", "Alder County, TX", "Alder County, TX, US", "Alder, tx", "Alder,TX"),
    *(
        "Alder, TX ",
        "Alder, T.X.",
        "Alder, Texas",
        "Alder, ",
        ", TX",
        "TX",
        "",
        None,
        "🚢 " * 700,
    ),
]
# When concatenated, several of these keys collide with each other or with a US location.
_NON_US_LOCATIONS = [
    *((None, "Vélor, South"), ("Texas", "Norland"), ("Tex", "asUS"), (None, "TexasUS")),
    *(
        ("ab", "Norland"),
        ("a", "bNorland"),
        ("Texas", "United States"),
        (None, "us"),
        ("x", ""),
    ),
    *((None, "***"), (None, "Norland"), ("", "Norland")),
]
_MOBILITY_LOCATIONS = [
    ("US", "United States", None, None),
    ("US", "United States", "Texas", None),
    (None, "United States", "Texas", None),
    ("us", "United States", "TexasAlder County", None),
    ("US", "United States", "Louisiana", " BECAN PARISH "),
    ("US", "United States", "Louisiana", "Жрко"),
    ("US", "United States", "Louisiana", "Long" * 11 + "ng"),
    ("US", "United States", "Atlantis", "Alder County"),
    ("VS", "South Velor", None, None),
    ("NA", "Norland", "Texas", None),
    ("NA", "Norland", "ab", "c"),
    ("NA", "Norland", "abc", None),
    ("NA", "Norland", None, "abc"),
    ("NA", "Norland", None, None),
    ("XX", "---", "", ""),
]
_EDGE_CASE_LINES = [
    "",
    HEADER,
    'NA,Norland,"a, ""b""","",2020-03-02,1,2,3,4,5,6',
    "NA,Norland, padded ,,2020-03-02,+1,-0,007,,,",
    "NA,Norland,,,,1,2,3,4,5,6",
    "NA,,,,2020-03-02,1,2,3,4,5,6",
    '"NA","Norland","q","","2020-03-02","1","","3","4","5","6"',
    "NA,Norland,,,2020-02-30,1,2,3,4,5,6",
    "NA,Norland,,,2020-3-2,1,2,3,4,5,6",
    "NA,Norland,,,0000-01-01,1,2,3,4,5,6",
    "NA,Norland,,,2020-03-02,1.5,2,3,4,5,6",
    "NA,Norland,,,2020-03-02,1, 2,3,4,5,6",
    "NA,Norland,,,2020-03-02,1,2,n/a,4,5,6",
    "NA,Norland,,,2020-03-02,1,2,3,9223372036854775808,5,6",
    "NA,Norland,,,2020-03-02,1,2,3,4,5",
    "NA,Norland,,,2020-03-02,1,2,3,4,5,6,",
    'NA,Nor"land,,,2020-03-02,1,2,3,4,5,6',
    'NA,"Norland,,,2020-03-02,1,2,3,4,5,6',
    'NA,"Nor"land,,,2020-03-02,1,2,3,4,5,6',
    'NA,Norland,"' + '""x,' * 20_000 + '",,2020-03-02,1,2,3,4,5,6',
]


def generate_dirty_feeds(seed: int = 1) -> dict[str, list[dict]]:
    """Generate six weeks of each feed with gaps, duplicates, conflicts and nulls in all columns."""
    rng = random.Random(seed)
    dates = [day(offset) for offset in range(-1, 43)]
    cases, counties, mobility = [], [], []

    def generate_running_totals():
        total = 0
        increment_limit = rng.choice([4, 12, 40, 90])
        for date in dates:
            total += rng.choice(
                [-9, 600, *(rng.randrange(increment_limit) for _ in range(25))]
            )
            yield date, total

    def generate_case_measures(total):
        recovered = rng.choice([0, 5, 2**33])
        return {"deaths": total // 9, "recovered": recovered, "active": total - 20}

    def add_mobility_rows(location):
        for date in dates:
            change = rng.randint(-70, -28)
            measures = {name: change + rng.randint(0, 3) for name in MOBILITY_COLUMNS}
            mobility.append(mobility_row(*location, date, **measures))

    for index, (name, state_abbr, state, state_code, lat, lon) in enumerate(
        _COUNTIES, start=1
    ):
        code = f"{state_code}{index:03d}"
        add_mobility_rows(("US", "United States", state, f"{name} County"))
        for date, total in generate_running_totals():
            raw_fips = rng.choice(
                [*[code] * 30, f" {code} ", f"00{code}", f"{code}.0", "0", "x"]
            )
            coordinates = rng.choice([*[(lat, lon)] * 30, (0.0, 0.0), (91.0, lon)])
            attributes = {
                "latitude": coordinates[0],
                "longitude": coordinates[1],
                "fips": raw_fips,
            }
            admin2 = rng.choice([*[name] * 40, name.upper()])
            attributes |= {"admin2": admin2, "combined_key": f"{name}, {state}, US"}
            cases.append(
                case_row(
                    state,
                    "US",
                    date,
                    total,
                    **generate_case_measures(total),
                    **attributes,
                )
            )
            invalid_states = state_abbr.lower(), "ZZ", "TX" if index > 17 else ""
            raw_state = rng.choice([*[state_abbr] * 60, *invalid_states])
            case_count = total + rng.choice([0, 0, 3])
            county = raw_fips, f"{name} County", raw_state, state_code
            counties.append(county_row(*county, date, case_count, 1))
    for location in [
        *((province, "US") for province in _EDGE_CASE_US_LOCATIONS),
        *_NON_US_LOCATIONS,
    ]:
        cases += [
            case_row(*location, date, total, **generate_case_measures(total))
            for date, total in generate_running_totals()
        ]
    for location in _MOBILITY_LOCATIONS:
        add_mobility_rows(location)

    updates = []
    late_rows = [
        *rng.choices(cases[:300] + cases[-300:], k=500),
        case_row("New", "US", day(50), 7),
    ]
    for index, row in enumerate(_inject_anomalies(late_rows, "confirmed", rng)):
        delay_days = rng.choice([0, 2.999, 3, 7.999, 8, 13.5, 14, 90])
        received_at = make_timestamp(
            ((row["date"] or day(0)) - day(0)).days + delay_days
        )
        update = {**row, "update_id": index * 7919 % 10007, "received_at": received_at}
        updates += [update] * rng.choice([1, 1, 1, 3])
    rng.shuffle(updates)

    def generate_revised_lines(count):
        rows = rng.choices(mobility[:60] + mobility[-200:], k=count)
        lines = (",".join(str(value or "") for value in row.values()) for row in rows)
        return [f"{line[:-1]}{rng.randrange(10)}" for line in lines]

    return {
        "case_raw": _inject_anomalies(cases, "confirmed", rng),
        "case_updates": updates,
        "county_raw": _inject_anomalies(counties, "confirmed_cases", rng),
        "mobility_raw": _inject_anomalies(
            mobility, MOBILITY_COLUMNS["workplaces"], rng
        ),
        "mobility_csv": [
            *csv_lines(
                "b.csv", make_timestamp(50), HEADER, *generate_revised_lines(150)
            ),
            *csv_lines(
                "c.csv",
                make_timestamp(50),
                HEADER,
                *generate_revised_lines(150),
                *_EDGE_CASE_LINES,
            ),
            *csv_lines(
                "a 100%.csv", make_timestamp(51), HEADER, *generate_revised_lines(50)
            ),
            *csv_lines("header only.csv", make_timestamp(52), HEADER),
        ],
    }


def _inject_anomalies(
    rows: list[dict], measure_column: str, rng: random.Random
) -> list[dict]:
    """Randomly drop rows and inject duplicates, conflicts and nulls, then shuffle the result."""
    dirty_rows = []
    for row in rows:
        conflicting_rows = [row, {**row, measure_column: row[measure_column] + 5}]
        for variant in rng.choice([*[[row]] * 25, [], [row, row], conflicting_rows]):
            dirty_rows.append(
                variant | {column: None for column in variant if rng.random() < 0.01}
            )
    rng.shuffle(dirty_rows)
    return dirty_rows
