"""Evaluate models on holdout data and compare them with naive baselines."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from random import Random

import numpy as np
import pytest

from staymix import STAY_CLASSES
from staymix.functions.stay_classes import counter_of
from staymix.plans.guests.anomalies import score_accounts
from staymix.plans.models.classifiers import predict_stay_classes
from staymix.plans.models.forecast import forecast_check_ins
from staymix.plans.models.segments import SHARE_TO_COUNTER
from tests.support import (
    HISTORY_STAY_DATES,
    collect_multiset,
    make_bookings,
    make_df,
    sql_rows,
)

OUTCOMES_SQL = """
    SELECT id, id IN (SELECT booking_id FROM booking_changes WHERE change_type = 'cancel' AND booking_id IS NOT NULL)
    FROM bookings
    WHERE id IS NOT NULL AND srch_ci NOT LIKE '%2016%'
"""
VISITS_SQL = """
    SELECT DISTINCT user_id, hotel_id, srch_ci LIKE '%2016%' FROM bookings
    WHERE user_id IS NOT NULL AND srch_ci IS NOT NULL AND hotel_id IN (SELECT id FROM hotels)
"""
FORECAST_DAYS_SQL = """
    SELECT srch_destination_id, day::DATE, count(*) FILTER (check_in = day),
           count(*) FILTER (check_in BETWEEN '2017-01-04' AND '2017-01-31') / 28
    FROM typed_bookings, range(DATE '2017-02-01', DATE '2017-02-15', INTERVAL 1 DAY) coming(day)
    WHERE srch_destination_id IS NOT NULL
    GROUP BY 1, 2
    HAVING min(check_in) < '2017-02-01'
"""

parametrize_datasets = pytest.mark.parametrize("tables", ["sample", "awkward"])


def count_by_columns(rows, *columns):
    return Counter(tuple(row[column] for column in columns) for row in rows)


def hotels_by_user(folder):
    """Return each user's booked hotels, split into the history year and the holdout years."""
    history = defaultdict(set)
    holdout = defaultdict(set)
    for user, hotel, in_history in sql_rows(folder, VISITS_SQL):
        (history if in_history else holdout)[user].add(hotel)
    return history, holdout


def recommendations_by_user(rows):
    recommendations = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["position"]):
        recommendations[row["user_id"]].append(row["hotel_id"])
        assert row["position"] == len(recommendations[row["user_id"]])
    return recommendations


@parametrize_datasets
def test_predicts_valid_stay_class_for_every_holdout_booking(results, folders, tables):
    rows = results.rows("stay_class_model", tables)
    expected = sql_rows(
        folders[tables],
        "SELECT id, stay_class FROM typed_bookings WHERE srch_ci NOT LIKE '%2016%'",
    )
    assert count_by_columns(rows, "id", "actual_class") == Counter(expected)
    assert {row["predicted_class"] for row in rows} <= {
        band.label for band in STAY_CLASSES.bands
    }


def test_stay_class_model_beats_majority_class_baseline(results):
    valid = (
        results.table("stay_class_model", "sample")
        .to_pandas()
        .query("actual_class != 'Erroneous data'")
    )
    baseline_accuracy = valid.actual_class.value_counts(normalize=True).max()
    assert (
        valid.actual_class == valid.predicted_class
    ).mean() >= baseline_accuracy + 0.08


def test_stay_class_prediction_ignores_check_out_date(spark):
    packages = [HISTORY_STAY_DATES | {"is_package": 1, "srch_co": "2016-10-26"}] * 30
    non_packages = [HISTORY_STAY_DATES | {"is_package": 0}] * 30
    holdout = [
        {"id": flag, "is_package": flag, "srch_co": day}
        for flag in (0, 1)
        for day in ("2017-01-06", None)
    ]
    actual = predict_stay_classes(
        make_bookings(spark, *packages, *non_packages, *holdout)
    )
    assert collect_multiset(actual, "id", "predicted_class") == {
        (0, "Standard stay"): 2,
        (1, "Long stay"): 2,
    }


@parametrize_datasets
def test_predicts_cancellation_risk_for_every_holdout_booking(results, folders, tables):
    rows = results.rows("cancellation_model", tables)
    assert count_by_columns(rows, "id", "cancelled") == Counter(
        sql_rows(folders[tables], OUTCOMES_SQL)
    )
    assert all(0 <= row["risk"] <= 1 for row in rows)


def test_cancellation_model_meets_auc_and_calibration_thresholds(results):
    rows = results.table("cancellation_model", "sample").to_pandas()
    num_positives = rows.cancelled.sum()
    num_negatives = (~rows.cancelled).sum()
    roc_auc = (
        rows.risk.rank()[rows.cancelled].mean() - (num_positives + 1) / 2
    ) / num_negatives
    assert roc_auc >= 0.65
    assert rows.risk.mean() == pytest.approx(rows.cancelled.mean(), abs=0.03)


@parametrize_datasets
def test_forecast_covers_every_known_destination_and_day(results, folders, tables):
    rows = results.rows("checkin_forecast", tables)
    expected = Counter(sql_rows(folders[tables], FORECAST_DAYS_SQL))
    assert (
        count_by_columns(rows, "srch_destination_id", "day", "actual", "baseline")
        == expected
    )
    assert all(0 <= row["forecast"] < np.inf for row in rows)


def test_forecast_beats_trailing_mean_baseline(results):
    days = results.table("checkin_forecast", "sample").to_pandas()
    assert (days.forecast - days.actual).abs().sum() <= 0.95 * (
        days.baseline - days.actual
    ).abs().sum()


def test_forecast_ignores_past_spike_and_future_data(spark):
    start = date(2017, 2, 1)

    def get_check_in_count(offset):
        return 900 if offset >= 0 or -14 <= offset < -7 else 10

    rows = [
        (1, start + timedelta(offset), get_check_in_count(offset))
        for offset in range(-35, 14)
    ]
    forecast = forecast_check_ins(
        make_df(spark, "srch_destination_id int, day date, check_ins bigint", rows),
        start,
    )
    assert collect_multiset(forecast, "actual", "round(forecast, 6)") == {(900, 10): 14}


@parametrize_datasets
def test_recommends_up_to_five_unvisited_hotels_per_user(results, folders, tables):
    history, _ = hotels_by_user(folders[tables])
    recommended = recommendations_by_user(results.rows("hotel_recommendations", tables))
    hotels = set().union(*history.values())
    assert set(recommended) <= set(history)
    for user, booked in history.items():
        assert (
            len(recommended[user])
            == len(set(recommended[user]) & (hotels - booked))
            == min(5, len(hotels - booked))
        )


def test_recommendation_hit_rate_beats_popularity_baseline(results, folders):
    history, holdout = hotels_by_user(folders["sample"])
    recommended = recommendations_by_user(
        results.rows("hotel_recommendations", "sample")
    )
    guest_counts = Counter(hotel for booked in history.values() for hotel in booked)
    ranking = sorted(guest_counts, key=lambda hotel: (-guest_counts[hotel], hotel))
    baseline = {
        user: [hotel for hotel in ranking if hotel not in booked][:5]
        for user, booked in history.items()
    }

    def count_hits(recommendations):
        return sum(
            not holdout[user].isdisjoint(hotels)
            for user, hotels in recommendations.items()
        )

    assert count_hits(recommended) > count_hits(baseline)


@parametrize_datasets
def test_assigns_segment_to_every_hotel_with_enough_bookings(results, folders, tables):
    rows = results.rows("hotel_segments", tables)
    shares = ", ".join(
        f"count(*) FILTER (stay_class = '{label}') / count(*)"
        for label in STAY_CLASSES.labels
    )
    query = f"SELECT hotel_id, count(*), {shares} FROM typed_bookings GROUP BY 1 HAVING count(hotel_id) >= 20"
    assert count_by_columns(rows, "hotel_id", "bookings", *SHARE_TO_COUNTER) == Counter(
        sql_rows(folders[tables], query)
    )
    assert {row["segment"] for row in rows} <= set(range(5))


def test_segments_have_low_variance_and_match_nearest_centroid(results):
    hotels = results.table("hotel_segments", "sample").to_pandas()
    points = hotels[list(SHARE_TO_COUNTER)].to_numpy()
    centroids = hotels.groupby("segment")[list(SHARE_TO_COUNTER)].mean()
    within_cluster_sse = (
        (points - centroids.loc[hotels.segment].to_numpy()) ** 2
    ).sum()
    assert within_cluster_sse <= 0.35 * ((points - points.mean(axis=0)) ** 2).sum()
    nearest_segments = centroids.index[
        ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2).argmin(axis=1)
    ]
    assert (nearest_segments == hotels.segment).mean() >= 0.95


def test_flags_agency_and_bot_accounts_as_anomalies(spark):
    rng = Random(6)

    def make_random_booking(user):
        booked_at = datetime(2016, 9, 1) + timedelta(minutes=rng.randrange(200_000))
        return {
            "user_id": user,
            "date_time": str(booked_at),
            "srch_co": f"2017-01-{rng.choice([6, 6, 8, 15]):02}",
        }

    guests = [
        make_random_booking(user)
        for user in range(500)
        for _ in range(rng.randint(1, 6))
    ]
    agency = [make_random_booking(1000) for _ in range(400)]
    bot = [{"user_id": 2000, "date_time": "2016-12-01 03:00:00", "srch_co": "n/a"}] * 25
    incomplete = [{"user_id": 3000, "date_time": None}, {"user_id": None}]
    scores = (
        score_accounts(make_bookings(spark, *guests, *agency, *bot, *incomplete))
        .toPandas()
        .set_index("user_id")
    )
    assert len(scores) == 503
    assert np.isfinite(scores.score).all()
    assert scores[scores.is_unusual].main_reason.to_dict() == {
        1000: "volume",
        2000: "burst",
    }


def test_older_weeks_contribute_to_forecast(spark):
    start = date(2017, 2, 1)
    rows = [
        (1, start - timedelta(days_ago), 1 if days_ago <= 7 * 12 else 10)
        for days_ago in range(1, 7 * 40 + 1)
    ]
    daily = make_df(spark, "srch_destination_id int, day date, check_ins bigint", rows)
    assert collect_multiset(
        forecast_check_ins(daily, start, decay=0.99), "round(forecast, 6)"
    ) == {(10,): 14}


@parametrize_datasets
def test_top_class_probabilities_match_reference_bootstrap(results, tables):
    actual = {
        (row["hotel_id"], row["stay_class"]): row
        for row in results.rows("popular_class_confidence", tables)
    }
    errors = []
    for hotel in results.rows("history_baseline", tables):
        counts = np.array([hotel[counter_of(label)] for label in STAY_CLASSES.labels])
        top_classes = (
            np.random.default_rng(1)
            .multinomial(counts.sum(), counts / counts.sum(), 30_000)
            .argmax(axis=1)
        )
        for class_index in np.flatnonzero(counts):
            row = actual.pop((hotel["hotel_id"], STAY_CLASSES.labels[class_index]))
            assert (row["stays"], row["is_most_popular"]) == (
                counts[class_index],
                class_index == counts.argmax(),
            )
            errors.append(abs(row["lead_chance"] - np.mean(top_classes == class_index)))
    assert not actual
    assert max(errors) < 0.04 and np.quantile(errors, 0.95) < 0.02
