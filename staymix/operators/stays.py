"""Join bookings to the weather on their check-in day.

A *stay* is one booking joined to one warm reading for its hotel and check-in day. Readings are not
deduplicated: a hotel-day that was reported twice produces two stays per booking.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from staymix.functions.dates import try_parse_date
from staymix.operators.bookings import filter_not_null, assign_windows, is_history
from staymix.operators.counts import sum_counters, get_counter_columns, history_counters
from staymix.operators.joins import lookup_join
from staymix.settings import DEFAULT_SETTINGS, Settings
from staymix.sources.dated import WeekPartitionedTable

READING_KEY = ["hotel_id", "wthr_date"]
WINDOW_KEY = ["hotel_id", "name", "window_start"]


def is_warm(settings: Settings = DEFAULT_SETTINGS) -> Column:
    """Check whether a reading exceeds `floor_c`. NaN does, since Spark orders it above every number; null does not."""
    return F.col("avg_tmpr_c") > settings.floor_c


def prepare_readings(weather: DataFrame) -> DataFrame:
    """Return the weather rows with non-null `hotel_id` and `wthr_date` join keys. String ids are cast to bigint."""
    keyed = weather.select(
        F.col("id").try_cast("bigint").alias("hotel_id"),
        "wthr_date",
        "name",
        "avg_tmpr_c",
    )
    return filter_not_null(keyed, *READING_KEY)


def with_weather_join_key(bookings: DataFrame, weather: DataFrame) -> DataFrame:
    """Add the `wthr_date` join key: the raw check-in string, or the parsed date if `weather` stores dates."""
    key_type = weather.schema["wthr_date"].dataType
    return bookings.withColumn(
        "wthr_date",
        F.col("srch_ci") if key_type == StringType() else try_parse_date("srch_ci"),
    )


def join_weather(bookings: DataFrame, weather: DataFrame) -> DataFrame:
    """Join each booking to every reading for its hotel and check-in day, warm or not. `bookings` may be a stream."""
    return with_weather_join_key(bookings, weather).join(
        prepare_readings(weather), READING_KEY
    )


def warm_days(
    weather: DataFrame, settings: Settings = DEFAULT_SETTINGS, by_name: bool = False
) -> DataFrame:
    """Count warm `readings` per hotel-day, also grouping by hotel name if `by_name` is set."""
    keys = [*READING_KEY, "name"] if by_name else READING_KEY
    return (
        prepare_readings(weather)
        .filter(is_warm(settings))
        .groupBy(*keys)
        .agg(F.count("*").alias("readings"))
    )


def join_warm_days(bookings: DataFrame, days: DataFrame) -> DataFrame:
    """Inner join bookings to `warm_days` on hotel and check-in day. Each row represents `readings` stays."""
    return lookup_join(with_weather_join_key(bookings, days), days, READING_KEY)


def count_stays(booking_counts: DataFrame, days: DataFrame, *keys: str) -> DataFrame:
    """Aggregate booking counters into stay counters per key, given the output of `warm_days`.

    Counters are multiplied by the number of readings, so duplicate readings never fan out the join. Where the keys
    allow it, bookings are pre-aggregated per hotel-day before the weather join.
    """
    if set(keys) <= set(days.columns):
        stays = sum_counters(
            with_weather_join_key(booking_counts, days), *READING_KEY
        ).join(days, READING_KEY)
    else:
        stays = join_warm_days(booking_counts, days)
    weighted = {
        counter: F.col(counter) * F.col("readings")
        for counter in get_counter_columns(booking_counts)
    }
    return sum_counters(stays.withColumns(weighted), *keys)


class LiveWarmDays:
    """The `warm_days` lookup for live bookings, materialised once so that a micro-batch reads only its own dates."""

    def __init__(
        self,
        weather: DataFrame,
        settings: Settings = DEFAULT_SETTINGS,
        by_name: bool = False,
    ) -> None:
        days = warm_days(
            weather.filter(~is_history(settings, "wthr_date")), settings, by_name
        )
        self._days = WeekPartitionedTable(
            days, try_parse_date("wthr_date"), "warm-days"
        )

    def count_stays(self, booking_counts: DataFrame, *keys: str) -> DataFrame:
        return count_stays(
            booking_counts,
            self._days.beside(booking_counts, try_parse_date("srch_ci")),
            *keys
        )


def history_windows(
    bookings: DataFrame, weather: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate historical stay counters per hotel, name and window."""
    booking_counts = assign_windows(history_counters(bookings, settings), settings)
    return count_stays(
        booking_counts, warm_days(weather, settings, by_name=True), *WINDOW_KEY
    )


def history_totals(
    bookings: DataFrame, weather: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate historical stay counters per hotel. Equivalent to summing each hotel's `history_windows`."""
    booking_counts = filter_not_null(history_counters(bookings, settings), "event_time")
    return count_stays(booking_counts, warm_days(weather, settings), "hotel_id")
