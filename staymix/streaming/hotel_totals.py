"""Running totals with one row per hotel, initialized from history and incremented by each micro-batch."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staymix.functions.dates import format_month
from staymix.functions.stay_classes import StayScheme
from staymix.operators.bookings import filter_not_null
from staymix.operators.counts import live_counters, stay_mix_columns
from staymix.operators.stays import LiveWarmDays, history_totals
from staymix.settings import DEFAULT_SETTINGS, Settings
from staymix.sources.committed import HOTEL_BUCKETS, AppendLog, BucketSpec
from staymix.sources.replay import Replay, replay_deliveries
from staymix.sources.schemas import BOOKING_CORE_SCHEMA, counter_fields_ddl
from staymix.sources.scratch import new_scratch_path, spooled
from staymix.sources.tables import Tables
from staymix.streaming.runner import for_each_stateless_batch


class RunningTotals:
    """Maintains per-hotel totals of historical and live stays.

    Args:
        baseline: The history counters per hotel. Only read when the table is first created.
    """

    def __init__(
        self,
        baseline: DataFrame,
        weather: DataFrame,
        base_dir: str,
        buckets: BucketSpec = HOTEL_BUCKETS,
        settings: Settings = DEFAULT_SETTINGS,
    ) -> None:
        self.settings = settings
        self.checkpoint = f"{base_dir}/checkpoint"
        self._warm_days = LiveWarmDays(weather, settings)
        schema = f"hotel_id bigint, live_stays bigint, {counter_fields_ddl(settings.scheme.counters)}"
        self.table = buckets.table(
            weather.sparkSession, f"{base_dir}/totals", schema, "hotel_id"
        )
        self.table.start_from(
            baseline.selectExpr(
                "hotel_id", "0L AS live_stays", *settings.scheme.counters
            )
        )

    def tallies(self, bookings: DataFrame, *extra_columns: str) -> DataFrame:
        """Select the keys and counters needed for the totals from live bookings with a non-null event time."""
        booking_counts = filter_not_null(
            live_counters(bookings, self.settings), "event_time"
        )
        return booking_counts.select(
            "hotel_id", "srch_ci", *extra_columns, *self.settings.scheme.counters
        )

    def gains(self, booking_counts: DataFrame, *keys: str) -> DataFrame:
        """Aggregate a micro-batch of `booking_counts` into counter increments per hotel and `keys`."""
        stay_counts = self._warm_days.count_stays(booking_counts, "hotel_id", *keys)
        return stay_counts.withColumn("live_stays", self.settings.scheme.stays())

    def run(self, bookings: DataFrame) -> None:
        for_each_stateless_batch(self.tallies(bookings), self.checkpoint, self._add)

    def _add(self, batch_id: int, booking_counts: DataFrame) -> None:
        self.table.merge(batch_id, self.gains(booking_counts))

    def read(self) -> DataFrame:
        scheme = self.settings.scheme
        history_stays = (scheme.stays() - F.col("live_stays")).alias("history_stays")
        return self.table.read().select(
            "hotel_id", history_stays, "live_stays", *stay_mix_columns(scheme)
        )


def find_leading_class_changes(
    previous_totals: DataFrame, increments: DataFrame, scheme: StayScheme
) -> DataFrame:
    """Add `increments` to `previous_totals` in `delivery` order and return each change in a hotel's leading class."""
    delivery_window = Window.partitionBy("hotel_id").orderBy(
        F.asc_nulls_first("delivery")
    )
    return (
        previous_totals.unionByName(increments, allowMissingColumns=True)
        .withColumns(
            {
                counter: F.sum(counter).over(delivery_window)
                for counter in scheme.class_counters
            }
        )
        .withColumn("new_type", scheme.most_popular())
        .withColumn("old_type", F.lag("new_type").over(delivery_window))
        .filter(
            F.isnotnull("delivery") & ~F.col("new_type").eqNullSafe(F.col("old_type"))
        )
        .select(
            "hotel_id",
            "delivery",
            "old_type",
            "new_type",
            scheme.stays().alias("stays"),
        )
    )


class LeadingClassMonitor:
    """Updates running totals and logs an event whenever a monthly delivery changes a hotel's leading class.

    Run this instead of `RunningTotals.run`, and only after a delivery has fully landed.
    """

    def __init__(
        self, spark: SparkSession, totals: RunningTotals, events_dir: str
    ) -> None:
        self._spark = spark
        self._totals = totals
        schema = "hotel_id bigint, delivery string, old_type string, new_type string, stays bigint"
        self._events = AppendLog(spark, events_dir, schema)

    def run(self, bookings: DataFrame) -> None:
        """Process the `bookings` stream, which must have an `arrived_at` column."""
        booking_counts = self._totals.tallies(
            bookings.withColumn("delivery", format_month("arrived_at")), "delivery"
        )
        for_each_stateless_batch(
            booking_counts, self._totals.checkpoint, self._compare_and_add
        )

    def _compare_and_add(self, batch_id: int, booking_counts: DataFrame) -> None:
        table = self._totals.table
        with spooled(
            self._spark, self._totals.gains(booking_counts, "delivery")
        ) as increments:
            previous_totals = table.read_matching(increments, batch_id)
            self._events.append(
                batch_id,
                find_leading_class_changes(
                    previous_totals, increments, self._totals.settings.scheme
                ),
            )
            table.merge(batch_id, increments)

    def read(self) -> DataFrame:
        return self._events.read()


def _init_totals_from_history(tables: Tables, base_dir: str) -> RunningTotals:
    return RunningTotals(
        history_totals(tables.bookings, tables.hotel_weather),
        tables.hotel_weather,
        base_dir,
    )


def stream_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return historical and live stays per hotel after streaming all bookings, restarting between deliveries."""
    tables = Tables(spark, data_dir)
    replay = Replay.by_arrival(tables.bookings, BOOKING_CORE_SCHEMA, "quarter")
    job = _init_totals_from_history(tables, new_scratch_path(spark, "running-totals"))
    for _ in replay_deliveries(replay):
        job.run(replay.stream())
    return job.read()


def stream_leader_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one event for each monthly delivery that changed a hotel's most popular stay class."""
    tables = Tables(spark, data_dir)
    replay = Replay.by_arrival(tables.bookings, BOOKING_CORE_SCHEMA, "month")
    base_dir = new_scratch_path(spark, "leader-watch")
    job = LeadingClassMonitor(
        spark, _init_totals_from_history(tables, base_dir), f"{base_dir}/events"
    )
    for _ in replay_deliveries(replay):
        job.run(replay.stream())
    return job.read()
