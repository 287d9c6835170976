"""Row-level booking transformations. All of them support both batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staymix.functions.dates import format_interval, try_parse_date, try_parse_timestamp
from staymix.functions.stay_classes import MAX_NIGHTS, STAY_CLASSES, StayScheme
from staymix.settings import DEFAULT_SETTINGS, Settings


def is_history(
    settings: Settings = DEFAULT_SETTINGS, day_text: str = "srch_ci"
) -> Column:
    """Check whether a date string column contains the history year. Nulls yield null (neither historical nor live)."""
    return F.col(day_text).contains(settings.history_year)


def is_family() -> Column:
    return F.col("srch_children_cnt") > 0


def is_live(settings: Settings = DEFAULT_SETTINGS) -> Column:
    return (
        ~is_history(settings) & is_family()
        if settings.families_only
        else ~is_history(settings)
    )


def parse_bookings(bookings: DataFrame, scheme: StayScheme = STAY_CLASSES) -> DataFrame:
    """Add `event_time`, `check_in`, `check_out` and `nights` (each null if parsing fails), plus `stay_class`.

    Spark prunes any of these columns that are not used downstream.
    """
    return classify_stays(bookings, scheme).withColumn(
        "event_time", try_parse_timestamp("date_time")
    )


def classify_stays(df: DataFrame, scheme: StayScheme = STAY_CLASSES) -> DataFrame:
    """Add `check_in`, `check_out`, `nights` and `stay_class` to any DataFrame with `srch_ci` and `srch_co`."""
    return (
        df.withColumns(
            {
                "check_in": try_parse_date("srch_ci"),
                "check_out": try_parse_date("srch_co"),
            }
        )
        .withColumn("nights", F.datediff("check_out", "check_in"))
        .withColumn("stay_class", scheme.classify(F.col("nights")))
    )


def lead_days() -> Column:
    """Return the lead time in days from booking date to check-in. Requires parsed bookings."""
    return F.datediff("check_in", "event_time")


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, this predicate is pushed down to the file scan."""
    return df.filter(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def filter_valid_stays(bookings: DataFrame) -> DataFrame:
    """Parse bookings and keep those with a non-null `hotel_id` and a stay of 1 to `MAX_NIGHTS` nights."""
    return filter_not_null(parse_bookings(bookings), "hotel_id").filter(
        F.col("nights").between(1, MAX_NIGHTS)
    )


def assign_windows(df: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Add `window_start`, the start of each row's tumbling event-time window. Drop rows with a null `event_time`."""
    return df.withColumn(
        "window_start",
        F.window("event_time", format_interval(settings.window))["start"],
    )


def window_end(settings: Settings = DEFAULT_SETTINGS) -> Column:
    return (F.col("window_start") + F.lit(settings.window)).alias("window_end")
