"""Query registry, by category and by name. A query takes a session and a table directory, and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from staymix.plans.demand import flows, lead_times, occupancy
from staymix.plans.estimates import confidence, guest_counts, travel
from staymix.plans.guests import anomalies, habits, itineraries, retention
from staymix.plans.history import cleaned, facts, fanout, reports, sensitivity
from staymix.plans.hotels import duplicates, flow_rank, rivals
from staymix.plans.intake import compaction, dedup, ingest, lateness, quality
from staymix.plans.mix import breakdowns, custom_bands, leaders, moves, time_series
from staymix.plans.models import (
    classifiers,
    forecast,
    patterns,
    recommendations,
    regression,
    segments,
)
from staymix.plans.weather import lookups, losses, outliers, revisions, timelines
from staymix.streaming import (
    activity,
    amendments,
    closed_windows,
    feeds,
    full_run,
    horizons,
    hotel_totals,
    index_sync,
    live_counts,
    live_weather,
    records,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES_BY_CATEGORY: dict[str, tuple[Query, ...]] = {
    "History": (
        reports.batch_report,
        reports.configured_report,
        reports.history_baseline,
        facts.stay_facts,
        fanout.merge_fanout_audit,
        sensitivity.temperature_floor_sensitivity,
        cleaned.cleaned_history_comparison,
    ),
    "Live feeds": (
        feeds.stream_snapshot,
        feeds.stream_console_feed,
        feeds.stream_search_feed,
        feeds.stream_restart,
        full_run.full_run,
        closed_windows.history_merge_totals,
        closed_windows.stream_late_data,
        closed_windows.closed_window_corrections,
        index_sync.search_index_sync,
    ),
    "Live tables": (
        live_counts.stream_stay_counts,
        live_counts.incremental_checkin_counts,
        live_counts.stream_top_hotels,
        hotel_totals.stream_running_totals,
        amendments.booking_changes_merge,
        amendments.stream_net_stay_counts,
        live_weather.stream_await_weather,
        live_weather.stream_weather_refresh,
    ),
    "Live events": (
        records.stream_stay_facts,
        records.stream_dedup_bookings,
        horizons.stream_dedup_within_horizon,
        records.stream_quick_cancellations,
        horizons.stream_quick_cancellations_bounded,
        hotel_totals.stream_leader_changes,
        activity.stream_demand_surges,
        activity.stream_user_sessions,
    ),
    "Intake": (
        ingest.booking_ingest,
        dedup.booking_dedup,
        compaction.booking_folder_compaction,
        quality.booking_loss_funnel,
        quality.erroneous_stay_causes,
        quality.booking_column_profile,
        quality.arrival_delay_profile,
        lateness.lateness_trade_off,
    ),
    "Weather": (
        revisions.weather_upsert,
        revisions.weather_restatement,
        timelines.weather_coverage_gaps,
        timelines.weather_gap_fill,
        timelines.cold_spells,
        timelines.hotel_name_history,
        lookups.weather_asof_join,
        lookups.whole_stay_weather,
        lookups.nearest_hotel_weather,
        losses.repeated_reading_audit,
        losses.weather_recovery_options,
        outliers.suspect_weather_readings,
    ),
    "Stay mix": (
        breakdowns.stay_mix_by_temperature,
        breakdowns.stay_mix_rollup,
        breakdowns.stay_mix_by_segment,
        custom_bands.custom_band_report,
        leaders.top_hotels_per_class,
        leaders.preference_shift,
        time_series.dashboard_time_series,
        moves.amendment_class_moves,
        moves.guest_class_transitions,
    ),
    "Demand": (
        occupancy.nightly_occupancy,
        occupancy.hotel_idle_days,
        occupancy.demand_spikes,
        lead_times.lead_time_percentiles,
        lead_times.booking_pace,
        flows.origin_destination_flows,
    ),
    "Guests": (
        habits.guest_top_stay_class,
        habits.guest_cohort_retention,
        itineraries.overlapping_stays,
        itineraries.guest_trips,
        anomalies.unusual_accounts,
        retention.guest_data_expiry,
    ),
    "Hotels": (
        duplicates.duplicate_hotel_groups,
        rivals.co_booked_hotels,
        rivals.hotel_competitive_sets,
        flow_rank.hotel_flow_rank,
    ),
    "Estimates": (
        guest_counts.approx_distinct_guests,
        guest_counts.approx_guest_overlap,
        travel.approx_distance_quantiles,
        travel.heavy_hitter_routes,
        confidence.popular_class_confidence,
    ),
    "Models": (
        classifiers.stay_class_model,
        classifiers.cancellation_model,
        forecast.checkin_forecast,
        patterns.booking_pattern_rules,
        recommendations.hotel_recommendations,
        regression.temperature_stay_regression,
        segments.hotel_segments,
    ),
}

QUERIES: dict[str, Query] = {
    query.__name__: query
    for queries in QUERIES_BY_CATEGORY.values()
    for query in queries
}
