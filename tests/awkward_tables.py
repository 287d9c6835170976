"""Small input tables covering edge cases. All values are synthetic, and many are deliberately invalid.

Values are sampled from very short lists, so ties, duplicates, hot keys and boundary values are common.
"""

from datetime import date, datetime, timedelta
from math import inf, nan
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from staymix.sources.schemas import (
    BOOKING_CHANGE_SCHEMA,
    STAMPED_BOOKING_SCHEMA,
    WEATHER_READING_SCHEMA,
)

BOOKING_COUNT = 1500
HOT_HOTEL = 2**40
HOTELS = [HOT_HOTEL, -5, *range(14)]
DAYS = [date(2016, 12, 20) + timedelta(days) for days in range(50)]
NAMES = [
    "Sea View",
    "sea  view ",
    "Sea Vew",
    'The "Old"\nMill\t\\',
    "Café",
    "Cafe\u0301",
    "\U0001f3e8",
    "",
    None,
]
UNPARSEABLE_DATES = [
    None,
    "",
    "n/a",
    "2016-02-30",
    "05/01/2017",
    "2017-13-01",
    "12:30:00",
    "some day in 2016, or so " * 40,
]
# Strings that Spark's casts would accept: signed or non-four-digit years, and named time zones.
UNPARSEABLE_DATES += ["170105", "2017015", "-2017-01-05"]
BAD_TIMES = [
    "2017-01-01 25:00:00",
    "2017-01-05 08:00:10 PST",
    "2017-01-05 08:00:10 Europe/Paris",
]
TEMPERATURES = [
    -7.5,
    -5.0,
    -0.1,
    -0.0,
    0.0,
    0.1,
    5.0,
    10.0,
    10.5,
    22.25,
    nan,
    inf,
    -inf,
    None,
]
NIGHTS = [-2, 0, 1, 1, 1, 2, 3, 7, 8, 14, 15, 29, 30, 400]
ARRIVALS = [
    datetime(2016, 11, 30, 23, 55),
    datetime(2016, 12, 1),
    datetime(2017, 1, 1),
    datetime(2017, 1, 1, 0, 5),
]
COORDINATES = [
    (10.0, 179.9995),
    (10.0007, -179.9996),
    (10.03, 179.97),
    (89.9995, 20.0),
    (89.9992, -150.0),
    (0.0, 0.001),
]
INVALID_COORDINATES = [(0.0, 0.0), (91.0, 5.0), (None, 5.0), (nan, 5.0)]

_TIMESTAMP_TYPE = pa.timestamp("us")


def _to_arrow_fields(schema: StructType) -> list[pa.Field]:
    return list(to_arrow_schema(schema, timestamp_utc=False))


def _add_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    """Append one duplicate of a sample of rows and many duplicates of the first row."""
    return [*rows, *rng.sample(rows, len(rows) // 10), *rows[:1] * (len(rows) // 20)]


def _random_date_string(rng: Random, day: date) -> str | None:
    format_variants = [
        f"{day.year}-{day.month}-{day.day}",
        f" {day}\t",
        f"{day}T08:00",
        f"{day:%Y-%m}",
    ]
    return rng.choice(
        [str(day)] * 20 + format_variants + [rng.choice(UNPARSEABLE_DATES)]
    )


def _random_event_time(rng: Random, arrival: datetime) -> datetime:
    """Return a time a multiple of 30 minutes before `arrival`, with up to 10 seconds of jitter."""
    jitter = timedelta(seconds=rng.choice([0, 0, 0, -10, -0.001, 0.25, 9.999, 10]))
    return (
        arrival
        - timedelta(minutes=30 * rng.choice([0, 1, 2, 3, 4, 6, 1488, 1490]))
        + jitter
    )


def _random_timestamp_string(rng: Random, ts: datetime) -> str | None:
    format_variants = [
        f"{ts.isoformat()}Z",
        f"{ts + timedelta(hours=2)}+02:00",
        f" {ts} ",
        str(ts.date()),
    ]
    epoch_edge_cases = ["1970-01-01 00:00:00", "1969-12-31 23:00:01"]
    return rng.choice(
        [str(ts)] * 20
        + format_variants
        + epoch_edge_cases
        + [rng.choice(UNPARSEABLE_DATES + BAD_TIMES)]
    )


def _generate_stay(rng: Random) -> dict:
    check_in = rng.choice(DAYS + DAYS[-8:-7] * 15)
    check_out = rng.choice(
        [check_in + timedelta(nights) for nights in NIGHTS * 3] + [date.max]
    )
    return {
        "srch_ci": _random_date_string(rng, check_in),
        "srch_co": _random_date_string(rng, check_out),
        "srch_children_cnt": rng.choice([None, -1, 0, 1, 1, 2]),
    }


def _generate_bookings(rng: Random) -> pa.Table:
    def make_booking(index: int) -> dict:
        arrival = rng.choice(ARRIVALS)
        return {
            **{
                name: rng.choice([None, -1, 0, 1, 1, 1, 1, 1])
                for name in STAMPED_BOOKING_SCHEMA.fieldNames()
            },
            **_generate_stay(rng),
            "id": rng.choice([index] * 6 + [None, 7, index // 2]),
            "date_time": _random_timestamp_string(
                rng, _random_event_time(rng, arrival)
            ),
            "orig_destination_distance": rng.choice(
                [None, nan, inf, 0.0, -0.0, rng.randrange(9000) / 4]
            ),
            "user_id": rng.choice([None, 0, 0, 0, *rng.sample(range(1, 150), 5)]),
            "hotel_id": rng.choice([None, 999, *HOTELS, *[HOT_HOTEL] * 8]),
            "arrived_at": arrival,
        }

    rows = [make_booking(index) for index in range(BOOKING_COUNT)]
    resent_rows = [row | {"arrived_at": ARRIVALS[-1]} for row in rows[::9]]
    return pa.Table.from_pylist(
        _add_duplicates(rng, rows + resent_rows),
        pa.schema(_to_arrow_fields(STAMPED_BOOKING_SCHEMA)),
    )


def _generate_changes(rng: Random) -> pa.Table:
    rows = [
        {
            **_generate_stay(rng),
            "change_id": change_id,
            "booking_id": rng.choice(
                [None, -1, 7, *rng.sample(range(BOOKING_COUNT // 4), 9)]
            ),
            "change_type": rng.choice(
                ["amend", "amend", "cancel", "cancel", "CANCEL", "note", None]
            ),
            "changed_at": _random_event_time(rng, rng.choice(ARRIVALS)),
            "arrived_at": rng.choice(ARRIVALS),
        }
        for change_id in range(600)
    ]
    schema = pa.schema(
        [*_to_arrow_fields(BOOKING_CHANGE_SCHEMA), ("arrived_at", _TIMESTAMP_TYPE)]
    )
    return pa.Table.from_pylist(_add_duplicates(rng, rows), schema)


def _generate_reading(rng: Random, hotel_id: int | None, day: date) -> dict:
    return {
        "id": hotel_id,
        "name": rng.choice([NAMES[(hotel_id or 0) % len(NAMES)]] * 40 + NAMES),
        "wthr_date": _random_date_string(rng, day),
        "avg_tmpr_c": rng.choice(TEMPERATURES),
    }


def _weather(rng: Random) -> pa.Table:
    coverage = dict.fromkeys(HOTELS[:-1], 0.9) | {None: 0.2, HOTELS[-2]: 0.2}
    hotel_days = [
        (hotel_id, day)
        for hotel_id, fraction in coverage.items()
        for day in DAYS
        if rng.random() < fraction
    ]
    rows = [
        _generate_reading(rng, hotel_id, day)
        for hotel_id, day in hotel_days + hotel_days[::7]
    ]
    return pa.Table.from_pylist(
        _add_duplicates(rng, rows), pa.schema(_to_arrow_fields(WEATHER_READING_SCHEMA))
    )


def _generate_revisions(rng: Random) -> pa.Table:
    rows = [
        _generate_reading(rng, rng.choice([None, *HOTELS]), rng.choice(DAYS[::2]))
        | {
            "revision_id": revision_id,
            "revised_at": rng.choice([*ARRIVALS, datetime(2017, 3, 1)]),
        }
        for revision_id in range(300)
    ]
    schema = pa.schema(
        [
            ("revision_id", pa.int64()),
            *_to_arrow_fields(WEATHER_READING_SCHEMA),
            ("revised_at", _TIMESTAMP_TYPE),
        ]
    )
    return pa.Table.from_pylist(_add_duplicates(rng, rows), schema)


def _generate_hotels(rng: Random) -> pa.Table:
    def make_hotel(hotel_id: int) -> dict:
        latitude, longitude = rng.choice(COORDINATES * 4 + INVALID_COORDINATES)
        return {
            "id": hotel_id,
            "name": rng.choice(NAMES),
            "country": rng.choice(["FJ", "FJ", "fj", "NO", None]),
            "city": rng.choice(["Port", "PORT", None]),
            "address": "1 Quay",
            "latitude": latitude,
            "longitude": longitude,
        }

    return pa.Table.from_pylist(
        [make_hotel(hotel_id) for hotel_id in [*HOTELS, *range(100, 140)]]
    )


def _build_bands() -> pa.Table:
    bands = [
        (4, "overlapping", "Any", 1, None),
        (2, "overlapping", "Few", 2, 8),
        (3, "overlapping", "Few", 7, 14),
        (5, "gaps", "Backwards", -3, 0),
        (6, "gaps", "Erroneous data", 29, 30),
        (1, "impossible", "Never", 5, 2),
    ]
    str_type, int_type = pa.string(), pa.int32()
    column_types = {
        "band_id": pa.int64(),
        "scheme": str_type,
        "label": str_type,
        "min_nights": int_type,
        "max_nights": int_type,
    }
    return pa.Table.from_pylist(
        [dict(zip(column_types, band)) for band in bands], pa.schema(column_types)
    )


def generate_edge_case_tables(seed: int = 1) -> dict[str, pa.Table]:
    rng = Random(seed)
    return {
        "bookings": _generate_bookings(rng),
        "booking_changes": _generate_changes(rng),
        "hotel_weather": _weather(rng),
        "weather_revisions": _generate_revisions(rng),
        "hotels": _generate_hotels(rng),
        "stay_bands": _build_bands(),
    }


def write_tables(tables: dict[str, pa.Table], output_dir: Path) -> str:
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
