"""Reconciliation tests for totals that multiple queries compute in different ways."""

import pyarrow.parquet as pq
import pytest

from staymix import STAY_CLASSES

CLASS_COUNTERS = STAY_CLASSES.class_counters

pytestmark = pytest.mark.parametrize("tables", ["sample", "awkward"])


@pytest.fixture
def result(results, tables):
    return lambda query: results.table(query, tables).to_pandas()


def test_booking_totals_match_source_row_count(result, folders, tables):
    row_count = pq.read_metadata(f"{folders[tables]}/bookings.parquet").num_rows
    assert result("booking_loss_funnel").bookings.sum() == row_count
    assert result("stay_mix_by_temperature")[CLASS_COUNTERS].sum().sum() == row_count
    assert {
        len(result(query))
        for query in ("booking_ingest", "weather_asof_join", "guest_data_expiry")
    } == {row_count}


def test_recovery_option_totals_match_bookings_missing_weather(result):
    options = result("weather_recovery_options")
    assert (
        options.bookings.sum()
        == result("booking_loss_funnel").query("outcome == 'no_weather'").bookings.sum()
    )
    assert (options.won_back + options.too_cold <= options.bookings).all()


def test_history_totals_match_across_queries(result):
    totals = result("batch_report")[CLASS_COUNTERS].sum().tolist()
    assert result("history_baseline")[CLASS_COUNTERS].sum().tolist() == totals
    assert (
        result("temperature_floor_sensitivity")
        .query("floor_c == 0")[CLASS_COUNTERS]
        .sum()
        .tolist()
        == totals
    )
    assert result("booking_loss_funnel").query("side == 'history'").stays.sum() == sum(
        totals
    )
    assert result("cleaned_history_comparison").reported_stays.sum() == sum(totals)


def test_warm_stay_breakdowns_sum_to_fact_table_row_count(result):
    expected = {len(result("stay_facts"))}
    assert (
        set(
            result("stay_mix_rollup").groupby("level")[CLASS_COUNTERS].sum().sum(axis=1)
        )
        == expected
    )
    assert (
        set(
            result("stay_mix_by_segment")
            .groupby("totalled")[CLASS_COUNTERS]
            .sum()
            .sum(axis=1)
        )
        == expected
    )
    assert set(result("custom_band_report").groupby("scheme").stays.sum()) == expected


def test_live_stay_counts_match_between_streaming_and_batch(result):
    expected = result("booking_loss_funnel").query("side == 'live'").stays.sum()
    assert result("stream_stay_counts")[CLASS_COUNTERS].sum().sum() == expected
    assert result("stream_running_totals").live_stays.sum() == expected
    assert result("stream_stay_facts").event_time.count() == expected
    final_totals = (
        result("dashboard_time_series")
        .groupby(["grain", "stay_class"])
        .running_stays.max()
    )
    assert set(final_totals.groupby("grain").sum()) == {expected}
    assert result("stream_await_weather")[CLASS_COUNTERS].sum().sum() == len(
        result("stream_stay_facts")
    )


def test_fanout_audit_matches_snapshot_totals(result):
    audit = result("merge_fanout_audit")
    snapshot = result("stream_snapshot")
    assert (audit.merged_rows.sum(), audit.merged_stays.sum()) == (
        len(snapshot),
        snapshot[CLASS_COUNTERS].sum().sum(),
    )


def test_corrected_closed_windows_match_single_batch_totals(result):
    corrections = result("closed_window_corrections")
    corrected = (
        result("stream_late_data").stays.sum()
        + (corrections.actual_stays - corrections.published_stays).sum()
    )
    windows = result("history_merge_totals")
    added_history = windows[["hotel_id"]].merge(result("history_baseline"))
    assert (
        windows[CLASS_COUNTERS].sum().sum() - added_history[CLASS_COUNTERS].sum().sum()
        == corrected
    )


def test_net_counts_match_active_merged_bookings(result):
    merged = result("booking_changes_merge")
    active = merged.query("status != 'cancelled'")
    transitions = result("amendment_class_moves")
    assert (
        result("stream_net_stay_counts")[CLASS_COUNTERS].sum().sum()
        == active.hotel_id.count()
    )
    assert (
        transitions.groupby("status").bookings.sum().to_dict()
        == merged.status.value_counts().to_dict()
    )


def test_bounded_state_can_only_drop_matches_or_add_duplicates(result, results, tables):
    bounded = (
        results.table("stream_quick_cancellations_bounded", tables)
        .drop_columns("matched_in")
        .to_pylist()
    )
    assert all(
        match in results.rows("stream_quick_cancellations", tables) for match in bounded
    )
    assert len(result("stream_dedup_within_horizon")) >= len(
        result("stream_dedup_bookings")
    )


def test_occupancy_sums_to_booked_nights(result):
    occupancy = result("nightly_occupancy")
    stays = result("whole_stay_weather")
    assert (occupancy.bookings.sum(), occupancy.arrivals.sum()) == (
        stays.nights.sum(),
        len(stays),
    )


@pytest.mark.parametrize(
    ("query", "key", "share"),
    [
        ("origin_destination_flows", "user_location_country", "share"),
        ("guest_class_transitions", "from_class", "share"),
        ("popular_class_confidence", "hotel_id", "lead_chance"),
    ],
)
def test_shares_sum_to_one(result, query, key, share):
    assert set(result(query).groupby(key, dropna=False)[share].sum().round(9)) == {1}
