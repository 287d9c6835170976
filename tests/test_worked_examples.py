"""Test queries on the small tables from `build_example_tables` against manually calculated results."""

from collections import Counter
from datetime import date

import pytest

SHORT = "Short stay"
STANDARD = "Standard stay"
EXTENDED = "Standard extended stay"
ERRONEOUS = "Erroneous data"
MIX_COLUMNS = "cnt_short_stay cnt_standard_stay cnt_erroneous_data"

# Query name -> (columns to compare, all expected rows). Dates and timestamps are given as strings.
EXPECTED = {
    "temperature_floor_sensitivity": (
        f"floor_c hotels_changed {MIX_COLUMNS}",
        [
            (-10, 0, 1, 2, 0),
            (-5, 0, 1, 2, 0),
            (0, 0, 1, 2, 0),
            (5, 1, 1, 0, 0),
            (10, 1, 1, 0, 0),
        ],
    ),
    "cleaned_history_comparison": (
        "hotel_id reported_stays reported_type cleaned_stays cleaned_type",
        [(1, 3, STANDARD, 1, EXTENDED)],
    ),
    "merge_fanout_audit": (
        "history_groups live_groups merged_rows true_stays merged_stays",
        [(2, 1, 2, 5, 7)],
    ),
    "closed_window_corrections": (
        "window_start published_stays actual_stays",
        [("2016-12-01 09:00:00", 1, 2)],
    ),
    "lateness_trade_off": (
        "month lateness_seconds bookings dropped withheld",
        [
            ("2016-12", seconds, 2, 0, 0)
            for seconds in (600, 3600, 21_600, 86_400, 604_800)
        ]
        + [("2017-01", 600, 4, 1, 1), ("2017-01", 3600, 4, 1, 1)]
        + [("2017-01", seconds, 4, 0, 3) for seconds in (21_600, 86_400, 604_800)],
    ),
    "booking_loss_funnel": (
        "side outcome bookings stays",
        [
            ("history", "counted", 2, 3),
            ("live", "counted", 2, 2),
            ("live", "no_weather", 4, 0),
        ],
    ),
    "erroneous_stay_causes": (
        "cause bookings share",
        [("same_day", 1, 0.125), ("missing_date", 1, 0.125)],
    ),
    "arrival_delay_profile": (
        "arrival_day p50_seconds max_seconds over_one_hour",
        [
            ("2016-12-01", 10_800, 14_400, 3),
            ("2017-01-01", 5400, 31 * 86_400 + 10_795, 3),
        ],
    ),
    "repeated_reading_audit": (
        "hotel_id repeated_days disputed_days bookings surplus_stays",
        [(1, 1, 0, 1, 1)],
    ),
    "weather_recovery_options": (
        "hotel_id remedy bookings won_back too_cold",
        [(1, "interpolate", 2, 1, 1), (1, "revise", 1, 1, 0), (2, "respell", 1, 1, 0)],
    ),
    "weather_coverage_gaps": (
        "gap_start days check_ins",
        [("2017-01-01", 1, 0), ("2017-01-03", 2, 2)],
    ),
    "weather_gap_fill": (
        "day avg_tmpr_c",
        [("2017-01-01", 6.5), ("2017-01-03", 4), ("2017-01-04", -2)],
    ),
    "cold_spells": ("first_day days lowest_c check_ins", [("2017-01-05", 3, -8, 0)]),
    "hotel_name_history": (
        "name version valid_to days_seen",
        [
            ("Mill", 1, "2017-01-02", 2),
            ("New Mill", 2, None, 5),
            ("Quay", 1, None, 2),
            ("Fort", 1, None, 1),
        ],
    ),
    "weather_asof_join": (
        "id avg_tmpr_c",
        [(1, 12), (2, 3), (3, 10), (4, 7), (5, 10), (6, 10), (7, 10), (8, 6)],
    ),
    "whole_stay_weather": (
        "id nights known_days max_c",
        [
            (1, 1, 1, 12),
            (2, 2, 1, 3),
            (3, 2, 1, 10),
            (4, 1, 1, 7),
            (5, 1, 1, 10),
            (8, 1, 0, None),
        ],
    ),
    "nearest_hotel_weather": (
        "day donor_id distance_km avg_tmpr_c",
        [
            ("2017-01-03", 2, 1.112, 7),
            ("2017-01-04", None, None, None),
            ("2017-01-09", None, None, None),
        ],
    ),
    "weather_restatement": (
        "stay_class warm_before gained lost warm_after",
        [(SHORT, 2, 1, 0, 3), (STANDARD, 2, 0, 1, 1)],
    ),
    "suspect_weather_readings": (
        "hotel_id day city_median_c crosses_freezing",
        [(3, "2017-01-02", 9, True)],
    ),
    "stay_mix_by_temperature": (
        f"band_from_c {MIX_COLUMNS}",
        [(10, 2, 1, 0), (5, 1, 0, 0), (0, 0, 1, 0), (None, 1, 0, 2)],
    ),
    "stay_mix_rollup": (
        f"level {MIX_COLUMNS}",
        [(level, 2, 3, 0) for level in ("hotel", "city", "country", "all")],
    ),
    "stay_mix_by_segment": (
        f"totalled channel {MIX_COLUMNS}",
        [(n, None if n % 2 else 0, 2, 3, 0) for n in range(8)],
    ),
    "custom_band_report": (
        "label stays is_most_popular",
        [("Overnight", 2, False), ("Any", 3, True)],
    ),
    "top_hotels_per_class": (
        "stay_class position name stays",
        [(SHORT, 1, "Mill", 2), (STANDARD, 1, "Mill", 3)],
    ),
    "preference_shift": (
        "history_stays live_stays history_type live_type shift",
        [(1, 2, SHORT, SHORT, 0.5)],
    ),
    "dashboard_time_series": (
        "grain period_start stay_class running_stays",
        [
            (grain, f"2016-12-01 {hour}:00:00", stay_class, 1)
            for grain, hour in [("minute", "09"), ("hour", "09"), ("day", "00")]
            for stay_class in (SHORT, STANDARD)
        ],
    ),
    "amendment_class_moves": (
        "booked_class status current_class bookings share",
        [
            (SHORT, "amended", EXTENDED, 1, 0.25),
            (SHORT, "booked", SHORT, 3, 0.75),
            (STANDARD, "cancelled", None, 1, 0.5),
            (STANDARD, "booked", STANDARD, 1, 0.5),
            (ERRONEOUS, "booked", ERRONEOUS, 2, 1),
        ],
    ),
    "guest_class_transitions": (
        "from_class to_class transitions",
        [(SHORT, STANDARD, 1), (STANDARD, SHORT, 2), (ERRONEOUS, ERRONEOUS, 1)],
    ),
    "nightly_occupancy": (
        "hotel_id night bookings children arrivals",
        [
            (1, "2016-12-30", 1, 1, 1),
            (1, "2016-12-31", 1, 0, 1),
            (1, "2017-01-01", 1, 0, 0),
            (1, "2017-01-02", 2, 3, 2),
            (1, "2017-01-03", 1, 2, 0),
            (1, "2017-01-09", 1, 1, 1),
            (2, "2017-01-03", 1, 1, 1),
        ],
    ),
    "hotel_idle_days": (
        "hotel_id check_in_days idle_days longest_idle_run longest_run_start",
        [(1, 6, 5, 4, "2017-01-05"), (2, 1, 0, 0, None)],
    ),
    "lead_time_percentiles": (
        "hotel_id stay_class p10_days p50_days p90_days",
        [
            (1, SHORT, 8, 29, 32),
            (1, STANDARD, 30, 30, 32),
            (1, ERRONEOUS, 2, 2, 3),
            (2, SHORT, 33, 33, 33),
        ],
    ),
    "booking_pace": (
        "week_start days_before booked on_books",
        [
            (week, days_before, booked, booked - (week == "2017-01-02" and booked > 0))
            for week, pace in {
                "2016-12-26": (2, 2, 2, 0, 0),
                "2017-01-02": (5, 3, 3, 3, 0),
                "2017-01-09": (1, 1, 0, 0, 0),
            }.items()
            for days_before, booked in zip((0, 7, 14, 28, 56), pace)
        ],
    ),
    "origin_destination_flows": (
        "user_location_country hotel_country bookings guests share",
        [(3, "NO", 8, 3, 1)],
    ),
    "guest_top_stay_class": (
        "user_id maxval most_popular_stay_type",
        [(7, 2, SHORT), (8, 1, SHORT), (9, 2, ERRONEOUS)],
    ),
    "guest_cohort_retention": (
        "cohort_week weeks_later active_guests",
        [("2016-11-28", 0, 2), ("2016-12-26", 0, 1)],
    ),
    "overlapping_stays": (
        "user_id hotel_id conflicts most_shared_nights",
        [(7, 1, 1, 1), (7, 2, 1, 1)],
    ),
    "guest_trips": (
        "user_id trip_start nights stays hotels",
        [
            (7, "2016-12-30", 1, 1, 1),
            (7, "2017-01-02", 2, 2, 2),
            (8, "2016-12-31", 3, 2, 1),
        ],
    ),
    "stream_quick_cancellations": ("booking_id change_id", [(3, 2)]),
    "stream_quick_cancellations_bounded": (
        "booking_id change_id matched_in",
        [(3, 2, "2017-01")],
    ),
    "search_index_sync": (
        "delivery hotel_id check_in action most_popular_stay_type",
        [
            ("2016-12", 1, "2016-12-30", "create", EXTENDED),
            ("2016-12", 1, "2016-12-31", "create", STANDARD),
            ("2016-12", 1, "2017-01-02", "create", STANDARD),
            ("2016-12", 2, "2017-01-03", "create", SHORT),
            ("2017-01", 1, "2016-12-31", "delete", None),
            ("2017-01", 1, "2017-01-02", "update", SHORT),
            ("2017-01", 1, "2017-01-09", "create", SHORT),
        ],
    ),
}


def normalize_value(value):
    if isinstance(value, date):
        return str(value).removesuffix("+00:00")
    return round(value, 3) if isinstance(value, float) else value


@pytest.fixture(scope="module", autouse=True)
def start_selected_cases(request, results):
    for item in request.session.items:
        if item.module is request.module:
            results.start(item.callspec.params["query"], "worked")


@pytest.mark.parametrize("query", EXPECTED)
def test_query_returns_expected_rows(query, results):
    columns, expected = EXPECTED[query]
    actual = [
        tuple(normalize_value(row[column]) for column in columns.split())
        for row in results.rows(query, "worked")
    ]
    assert Counter(actual) == Counter(expected)
