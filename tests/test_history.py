"""Tests for aggregating stays from bookings and weather, and both strategies for merging history into live counts."""

from collections import Counter
from datetime import date
from math import nan

from staymix import STAY_CLASSES, Band, Settings, StayScheme
from staymix.operators.bookings import classify_stays, is_history, is_live
from staymix.operators.counts import sum_counters, with_counters
from staymix.operators.merge import merge_by_hotel, merge_by_window
from staymix.operators.stays import history_totals, history_windows
from staymix.plans.history.facts import describe_stays
from staymix.plans.history.reports import backfill_year, write_report
from staymix.sources.schemas import WEATHER_READING_SCHEMA
from tests.support import (
    HISTORY_STAY_DATES,
    collect_multiset,
    make_bookings,
    make_df,
    make_warm_weather,
)


def test_derives_nights_and_stay_class_from_check_in_and_check_out(spark):
    stays = [
        ("2016-10-06", "2016-10-09", 3, "Standard stay"),
        ("2016-10-23", "2016-10-24", 1, "Short stay"),
        ("2016-10-10", "2016-10-20", 10, "Standard extended stay"),
        ("2016-09-25", "2016-10-16", 21, "Long stay"),
        ("2016-10-06", "2016-10-05", -1, "Erroneous data"),
        ("2016-10-06", "n/a", None, "Erroneous data"),
    ]
    actual = classify_stays(make_df(spark, "srch_ci string, srch_co string", stays))
    assert collect_multiset(
        actual, "srch_ci", "srch_co", "nights", "stay_class"
    ) == Counter(stays)


def test_counters_count_bookings_not_children(spark):
    hotel_1 = [(1, "Standard stay", 1), (1, "Short stay", 2), (1, "Standard stay", 3)]
    hotel_2 = [(2, "Short stay", 4), (2, "Short stay", 0)]
    hotel_3 = [(3, "Long stay", -1), (3, "Erroneous data", None)]
    df = make_df(
        spark,
        "hotel_id bigint, stay_class string, srch_children_cnt int",
        hotel_1 + hotel_2 + hotel_3,
    )
    actual = collect_multiset(
        sum_counters(with_counters(df), "hotel_id"), "hotel_id", *STAY_CLASSES.counters
    )
    assert actual == Counter(
        [(1, 0, 1, 2, 0, 0, 3), (2, 0, 2, 0, 0, 0, 1), (3, 1, 0, 0, 0, 1, 1)]
    )


def test_history_filter_selects_one_year_and_live_filter_selects_families_in_other_years(
    spark,
):
    rows = [
        (1, "2016-05-01", 0),
        (2, "01/05/2016", 1),
        (3, "2015-05-01", 1),
        (4, "2017-05-01", 0),
        (5, None, 1),
    ]
    bookings = make_df(spark, "id int, srch_ci string, srch_children_cnt int", rows)

    def collect_ids(condition):
        return sorted(row.id for row in bookings.filter(condition).collect())

    assert collect_ids(is_history()) == [1, 2]
    assert collect_ids(is_live()) == [3]
    assert collect_ids(is_live(Settings(families_only=False))) == [3, 4]


def test_weather_join_emits_one_stay_per_warm_reading_matching_check_in_string(spark):
    temperatures = {
        "zero": 0.0,
        "frost": -0.1,
        "unknown": None,
        "mild": 0.1,
        "broken": nan,
    }
    readings = [
        (1, name, "2017-01-05", temp_c) for name, temp_c in temperatures.items()
    ]
    readings += [
        (1, "mild", "2017-01-05", 0.1),
        (1, "respelled", "2017-1-5", 5.0),
        (None, "stray", "2017-01-05", 5.0),
    ]
    stays = describe_stays(
        make_bookings(spark, {}, {"hotel_id": None}),
        make_df(spark, WEATHER_READING_SCHEMA, readings),
    )
    assert collect_multiset(stays, "name") == {("mild",): 2, ("broken",): 1}


def test_weather_join_accepts_string_ids_and_date_type(spark):
    schema = "id string, name string, wthr_date date, avg_tmpr_c double"
    weather = make_df(
        spark,
        schema,
        [("1", "Inn", date(2016, 10, 6), 3.0), ("n/a", "Inn", date(2016, 10, 6), 3.0)],
    )
    bookings = make_bookings(
        spark,
        HISTORY_STAY_DATES,
        HISTORY_STAY_DATES | {"srch_ci": "2016-10-6"},
        {"srch_ci": "2016?"},
    )
    assert collect_multiset(
        history_totals(bookings, weather), "hotel_id", "cnt_standard_stay"
    ) == {(1, 2): 1}


def test_windows_are_end_exclusive_and_drop_invalid_timestamps(spark):
    times = [
        "2016-01-01 00:00:00",
        "2016-01-01 00:00:09.999999",
        "2016-01-01 00:00:10",
        "1969-12-31 23:59:55",
        "n/a",
    ]
    windows = history_windows(
        make_bookings(spark, *(HISTORY_STAY_DATES | {"date_time": t} for t in times)),
        make_warm_weather(spark),
    )
    assert collect_multiset(
        windows, "string(window_start)", "cnt_standard_stay"
    ) == Counter(
        [
            ("2016-01-01 00:00:00", 2),
            ("2016-01-01 00:00:10", 1),
            ("1969-12-31 23:59:50", 1),
        ]
    )


def test_report_keeps_duplicate_rows_and_overwrites_output(spark, tmp_path):
    bookings = make_bookings(
        spark, HISTORY_STAY_DATES, HISTORY_STAY_DATES | {"date_time": "2016-03-03"}
    )
    for _ in range(2):
        report = write_report(
            history_windows(bookings, make_warm_weather(spark)), str(tmp_path)
        )
        assert collect_multiset(report) == {
            ("Inn 1", 0, 0, 1, 0, 0, 1, "Standard stay"): 2
        }


def test_backfill_overwrites_only_target_year_partition(spark, tmp_path):
    bookings = make_bookings(spark, {}, HISTORY_STAY_DATES)
    weather = make_warm_weather(spark)
    backfill_year(bookings, weather, str(tmp_path), Settings("2016"))
    backfill_year(bookings, weather, str(tmp_path), Settings("2017"))
    backfill_year(bookings.union(bookings), weather, str(tmp_path), Settings("2017"))
    assert collect_multiset(
        spark.read.parquet(str(tmp_path)), "year", "cnt_with_children"
    ) == Counter([(2016, 1), (2017, 2)])


def test_custom_scheme_determines_counter_names(spark, tmp_path):
    settings = Settings(
        scheme=StayScheme((Band("Weekend", 1, 2), Band("Half week", 3, 4)), "Other")
    )
    windows = history_windows(
        make_bookings(spark, HISTORY_STAY_DATES), make_warm_weather(spark), settings
    )
    report = write_report(windows, str(tmp_path), settings)
    assert collect_multiset(
        report, "cnt_other", "cnt_half_week", "most_popular_stay_type"
    ) == {(0, 1, "Half week"): 1}


def test_merge_by_window_cross_joins_live_and_history_windows_per_hotel(spark):
    schema = "hotel_id bigint, cnt_stays bigint"
    live = make_df(spark, schema, [(1, 1), (1, 2), (1, 3), (2, 4)])
    history = make_df(spark, schema, [(1, 10), (1, 20), (3, 30)])
    assert collect_multiset(merge_by_window(live, history)) == Counter(
        (1, stays) for stays in (11, 12, 13, 21, 22, 23)
    )


def test_merge_by_hotel_returns_one_row_per_live_window(spark):
    schema = "hotel_id bigint, cnt_stays bigint"
    live = make_df(spark, schema, [(1, 1), (1, 2), (2, 4)])
    totals = make_df(spark, schema, [(1, 30), (3, 30)])
    assert collect_multiset(merge_by_hotel(live, totals)) == Counter(
        [(1, 31), (1, 32), (2, 4)]
    )
