"""Event-time windows over a stream of bookings."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staymix.functions.dates import format_interval, to_microseconds
from staymix.operators.bookings import filter_not_null
from staymix.operators.counts import sum_counters, live_counters
from staymix.settings import DEFAULT_SETTINGS, Settings

_TWO_THOUSAND_YEARS = timedelta(days=730_485)


@dataclass(frozen=True)
class StreamClock:
    """Event time shifted forward by a constant offset.

    Spark's initial watermark is 1970-01-01, so it would drop an older row as late even if it were the first to arrive.
    The offset moves all rows past that date. Progress reports show the shifted watermark: 4017 means 2017.
    """

    lead: timedelta = _TWO_THOUSAND_YEARS

    @classmethod
    def aligned_with(cls, window_duration: timedelta) -> "StreamClock":
        """Create a clock whose offset is a multiple of `window_duration`, preserving window boundaries."""
        return cls(_TWO_THOUSAND_YEARS + -_TWO_THOUSAND_YEARS % window_duration)

    def watermarked(self, df: DataFrame, lateness: timedelta) -> DataFrame:
        """Drop rows with a null `event_time` and add the shifted time as the watermarked column `clock`."""
        shifted_time = F.timestamp_micros(
            F.try_add(F.unix_micros("event_time"), F.lit(to_microseconds(self.lead)))
        )
        return (
            filter_not_null(df, "event_time")
            .withColumn("clock", shifted_time)
            .withWatermark("clock", format_interval(lateness))
        )

    def event_time(self, clock_col: str) -> Column:
        return F.timestamp_micros(F.unix_micros(clock_col) - to_microseconds(self.lead))


def count_live_bookings_by_window(
    bookings: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count a stream's live bookings per hotel, raw check-in string and `window_start`, using a watermark.

    Weather is joined after this aggregation: counting first reduces skew from hot hotel keys before any shuffle,
    and lets every live booking with a hotel advance the watermark, whether or not it matches a warm reading.
    """
    clock = StreamClock.aligned_with(settings.window)
    counters_df = filter_not_null(live_counters(bookings, settings), "hotel_id")
    projected_df = counters_df.select(
        "hotel_id", "srch_ci", "event_time", *settings.scheme.counters
    )
    window = F.window("clock", format_interval(settings.window))
    counts_df = sum_counters(
        clock.watermarked(projected_df, settings.lateness),
        window,
        "hotel_id",
        "srch_ci",
    )
    return counts_df.withColumn("window_start", clock.event_time("window.start")).drop(
        "window"
    )
