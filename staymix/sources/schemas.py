"""Explicit schemas for reading landing directories."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_BIGINT = LongType()
_INT = IntegerType()
_DOUBLE = DoubleType()
_STRING = StringType()
_TIMESTAMP = TimestampType()


def _build_schema(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# The 20 fields of a raw booking record, as sent by the booking sites.
BOOKING_SCHEMA = _build_schema(
    id=_BIGINT,
    date_time=_STRING,
    site_name=_INT,
    posa_continent=_INT,
    user_location_country=_INT,
    user_location_region=_INT,
    user_location_city=_INT,
    orig_destination_distance=_DOUBLE,
    user_id=_INT,
    is_mobile=_INT,
    is_package=_INT,
    channel=_INT,
    srch_ci=_STRING,
    srch_co=_STRING,
    srch_adults_cnt=_INT,
    srch_children_cnt=_INT,
    srch_rm_cnt=_INT,
    srch_destination_id=_INT,
    srch_destination_type_id=_INT,
    hotel_id=_BIGINT,
)

# A booking record plus the arrival timestamp of its file.
STAMPED_BOOKING_SCHEMA = StructType(
    [*BOOKING_SCHEMA, StructField("arrived_at", _TIMESTAMP)]
)

# The subset used by streaming aggregations: booking ID, dates and timestamps, destination, hotel and child count.
BOOKING_CORE_SCHEMA = StructType(
    [
        STAMPED_BOOKING_SCHEMA[name]
        for name in "id date_time srch_ci srch_co srch_children_cnt srch_destination_id hotel_id arrived_at".split()
    ]
)

BOOKING_CHANGE_SCHEMA = _build_schema(
    change_id=_BIGINT,
    booking_id=_BIGINT,
    change_type=_STRING,
    changed_at=_TIMESTAMP,
    srch_ci=_STRING,
    srch_co=_STRING,
    srch_children_cnt=_INT,
)

WEATHER_READING_SCHEMA = _build_schema(
    id=_BIGINT, name=_STRING, wthr_date=_STRING, avg_tmpr_c=_DOUBLE
)

WEATHER_REVISION_SCHEMA = StructType(
    [
        *_build_schema(revision_id=_BIGINT),
        *WEATHER_READING_SCHEMA,
        *_build_schema(revised_at=_TIMESTAMP),
    ]
)


class SchemaMismatch(ValueError):
    """Raised when an expected field is missing or has the wrong type."""


def validate_schema(actual: StructType, expected: StructType) -> None:
    """Raise `SchemaMismatch` listing any missing or mistyped fields. Field order and extra fields are ignored."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    expected_types = {field.name: field.dataType.simpleString() for field in expected}
    errors = [
        f"{name} should be {expected_type} but is {actual_types.get(name, 'missing')}"
        for name, expected_type in expected_types.items()
        if actual_types.get(name) != expected_type
    ]
    if errors:
        raise SchemaMismatch("; ".join(errors))


def counter_fields_ddl(counters: list[str], data_type: str = "bigint") -> str:
    """Return a DDL schema fragment declaring the given counter columns."""
    return ", ".join(f"{counter} {data_type}" for counter in counters)
