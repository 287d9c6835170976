"""Synthetic test tables, small enough to calculate each query's expected result manually.

January temperatures for hotel 1 (Celsius):   day  2    3   4   5   6   7   8   9
                                                   10   -   -   -8  -1  0   6   (4, late-arriving reading)
"""

from datetime import datetime

import pyarrow as pa

DECEMBER = datetime(2016, 12, 1, 12)
JANUARY = datetime(2017, 1, 1, 12)

_BOOKING_FIELDS = (
    "id user_id hotel_id date_time srch_ci srch_co srch_children_cnt arrived_at"
)
_BOOKINGS = [
    (1, 7, 1, "2016-12-01 08:00:00", "2016-12-30", "2016-12-31", 1, DECEMBER),
    (2, 8, 1, "2016-12-01 08:30:00", "2016-12-31", "2017-01-02", 0, DECEMBER),
    (3, 7, 1, "2016-12-01 09:00:00", "2017-01-02", "2017-01-04", 2, DECEMBER),
    (4, 7, 2, "2016-12-01 11:00:00", "2017-01-03", "2017-01-04", 1, DECEMBER),
    (5, 8, 1, "2016-12-01 09:00:05", "2017-01-02", "2017-01-03", 1, JANUARY),
    (6, 9, 1, "2017-01-01 10:00:00", "2017-01-03", "2017-01-03", 1, JANUARY),
    (7, 9, 1, "2017-01-01 10:30:00", "2017-01-04", None, 1, JANUARY),
    (8, None, 1, "2017-01-01 12:00:00", "2017-01-09", "2017-01-10", 1, JANUARY),
]
_COMMON_BOOKING_FIELDS = {
    "srch_destination_id": 5,
    "srch_rm_cnt": 1,
    "user_location_country": 3,
    "channel": 0,
}

_ROWS = {
    "hotel_weather": [
        (1, "Mill", "2016-12-30", 12.0),
        (1, "Mill", "2016-12-31", 3.0),
        (1, "Mill", "2016-12-31", 2.0),
        (1, "New Mill", "2017-01-02", 10.0),
        (1, "New Mill", "2017-01-05", -8.0),
        (1, "New Mill", "2017-01-06", -1.0),
        (1, "New Mill", "2017-01-07", 0.0),
        (1, "New Mill", "2017-01-08", 6.0),
        (2, "Quay", "2017-01-02", 9.0),
        (2, "Quay", "2017-1-3", 7.0),
        (3, "Fort", "2017-01-02", 0.0),
    ],
    "weather_revisions": [
        (1, 1, "Mill", "2016-12-31", -1.0, JANUARY),
        (2, 1, "New Mill", "2017-01-09", 4.0, JANUARY),
    ],
    "booking_changes": [
        (
            1,
            1,
            "amend",
            datetime(2016, 12, 1, 9),
            "2016-12-30",
            "2017-01-09",
            1,
            DECEMBER,
        ),
        (2, 3, "cancel", datetime(2016, 12, 1, 9, 30), None, None, None, JANUARY),
    ],
    "hotels": [
        (n, name, "NO", "Port", "1 Quay", 60 + n / 100, 5.0)
        for n, name in enumerate(["Mill", "Quay", "Fort"], 1)
    ],
    "stay_bands": [(1, "own", "Overnight", 1, 1), (2, "own", "Any", 1, None)],
}


def build_example_tables(reference_tables: dict[str, pa.Table]) -> dict[str, pa.Table]:
    """Build the example tables using the schemas of `reference_tables`."""
    records = {
        name: [dict(zip(reference_tables[name].column_names, row)) for row in rows]
        for name, rows in _ROWS.items()
    }
    records["bookings"] = [
        dict(zip(_BOOKING_FIELDS.split(), row)) | _COMMON_BOOKING_FIELDS
        for row in _BOOKINGS
    ]
    return {
        name: pa.Table.from_pylist(rows, reference_tables[name].schema)
        for name, rows in records.items()
    }
