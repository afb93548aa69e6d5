"""Boundary tests for the fraud detection queries, using rows exactly at their thresholds."""

from datetime import datetime, timedelta

import numpy as np
import pytest

from cardlens.detection import cards, merchants, networks, outliers, victims
from cardlens.star.changes import customer_history
from tests.tables import (
    collect_column,
    collect_rows,
    collect_sorted_rows,
    make_staging_df,
    make_star,
)

SECONDS_PER_DAY = 86_400


def timestamp_at_offset(seconds: int) -> str:
    """Return the timestamp ``seconds`` after a Wednesday at 23:30, half an hour before an epoch-aligned week ends."""
    return str(datetime(2019, 1, 2, 23, 30) + timedelta(seconds=seconds))


def make_star_with_amounts(spark, amounts):
    return make_star(
        spark,
        *(
            {"amount": amount, "at": timestamp_at_offset(i)}
            for i, amount in enumerate(amounts)
        ),
    )


def test_outliers_use_population_stddev(spark):
    report_df = outliers.category_anomalies(
        make_star_with_amounts(spark, [10] * 9 + [30, 100])
    )
    assert collect_rows(report_df, "anomalies", "max_z_score") == [(1, "3.08")]


@pytest.mark.parametrize("amounts", [[10] * 9 + [110], ["0.10"] * 10])
def test_amount_at_threshold_is_not_an_outlier(spark, amounts):
    assert outliers.anomalous_transactions(
        make_star_with_amounts(spark, amounts)
    ).isEmpty()


def test_sigma_clipping_stops_at_amount_equal_to_threshold(spark):
    report_df = outliers.sigma_clipping(
        make_star_with_amounts(spark, [10] * 9 + [110, 10_000, 1_000_000])
    )
    assert collect_rows(report_df) == [("grocery", 2, 10, 2, 0, 20.0, 30.0)]


def test_velocity_windows_exclude_start_and_span_week_boundaries(spark):
    transactions = [
        (0, "Fox"),
        (3599, "FOX "),
        (3600, "Owl"),
        (3600, None),
        (SECONDS_PER_DAY + 3599, "Elk"),
        (40 * SECONDS_PER_DAY, "Fox"),
    ]
    staging_df = make_staging_df(
        spark,
        *(
            {"trans_datetime": timestamp_at_offset(offset), "merchant": merchant}
            for offset, merchant in transactions
        ),
    )
    assert collect_rows(
        cards.card_velocity(staging_df)
        .orderBy("full_date")
        .drop("trans_num", "cc_num", "full_date")
    ) == [
        (1, 1, "10.00", 1, None),
        (2, 2, "20.00", 1, 3599),
        (3, 4, "40.00", 2, 1),
        (3, 4, "40.00", 2, 1),
        (1, 3, "30.00", 2, SECONDS_PER_DAY - 1),
        (1, 1, "10.00", 1, 39 * SECONDS_PER_DAY - 3599),
    ]


def test_resent_transaction_is_not_a_double_charge(spark):
    charges = [("a", 0), ("a", 10), ("b", 300), ("c", 601), ("d", 601)]
    staging_df = make_staging_df(
        spark,
        *(
            {"trans_num": trans_num, "trans_datetime": timestamp_at_offset(offset)}
            for trans_num, offset in charges
        ),
    )
    actual = collect_sorted_rows(
        cards.double_charges(staging_df),
        "previous_trans_num",
        "trans_num",
        "gap_seconds",
    )
    assert actual == [("a", "b", 300), ("c", "d", 0)]


def test_impossible_travel_skips_remote_purchases_and_allows_flight_speed(spark):
    transactions = [
        (0, 40, "fuel"),
        (60, 10, "Travel "),
        (120, 42, "fuel"),
        (3720, 50, "fuel"),
    ]
    staging_df = make_staging_df(
        spark,
        *(
            {
                "trans_datetime": timestamp_at_offset(offset),
                "merch_lat": lat,
                "category": category,
            }
            for offset, lat, category in transactions
        ),
    )
    actual = collect_rows(
        cards.impossible_travel(staging_df), "gap_seconds", "distance_km"
    )
    assert actual == [(120, pytest.approx(222.39, abs=0.01))]


def test_refunds_are_deduplicated_and_netted_against_purchases_per_merchant(spark):
    rows = [
        ("a", "Fox", 20),
        ("b", "FOX ", -20),
        ("b", "Fox", -20),
        ("c", "Owl", 5),
        ("d", "owl", -8),
    ]
    staging_df = make_staging_df(
        spark,
        *(
            {"trans_num": trans_num, "merchant": merchant, "amt": amt}
            for trans_num, merchant, amt in rows
        ),
    )
    assert collect_rows(cards.excess_refunds(staging_df)) == [
        (1, "Owl", 1, "8.00", "5.00", "3.00", "refunds_exceed_purchases")
    ]


def test_purchases_and_refunds_with_null_trans_num_count_unless_exact_duplicates(spark):
    rows = [
        (None, "Fox", 100, 0),
        ("a", "Fox", -40, 0),
        *((None, "Owl", -500, unix_time) for unix_time in (0, 0, 1)),
    ]
    staging_df = make_staging_df(
        spark,
        *(
            dict(zip(("trans_num", "merchant", "amt", "unix_time"), row))
            for row in rows
        ),
    )
    assert collect_rows(cards.excess_refunds(staging_df)) == [
        (1, "Owl", 2, "1000.00", "0.00", "1000.00", "no_purchase_seen")
    ]


def test_high_fraud_rate_is_significant_only_with_enough_transactions(spark):
    counts_by_merchant = {1: (3, 10), 2: (30, 100), 3: (10, 300)}
    facts = [
        {"merchant_id": merchant_id, "is_fraud": int(i < frauds)}
        for merchant_id, (frauds, txns) in counts_by_merchant.items()
        for i in range(txns)
    ]
    result_df = merchants.high_fraud_merchants(make_star(spark, *facts))
    assert collect_rows(
        result_df, "merchant_id", "fraud_pct", "category_fraud_pct"
    ) == [(2, "30.00", "10.49")]


def test_spend_history_excludes_transactions_in_same_second(spark):
    history = [
        {"amount": 9 + i % 2 * 2, "at": timestamp_at_offset(i)} for i in range(10)
    ]
    star = make_star(
        spark,
        *history,
        *(
            {"amount": amount, "at": timestamp_at_offset(60)}
            for amount in (13, 14, 900)
        ),
    )
    actual = collect_sorted_rows(
        victims.spend_anomalies(star), "amount", "prior_txns", "prior_mean", "z_score"
    )
    assert actual == [("14.00", 10, 10.0, 4.0), ("900.00", 10, 10.0, 890.0)]


def test_fraud_episode_continues_across_gap_of_exactly_two_days(spark):
    labels = [
        (-1, 0),
        (0, 1),
        (0, 0),
        (SECONDS_PER_DAY, 0),
        (SECONDS_PER_DAY, None),
        (2 * SECONDS_PER_DAY, 1),
        (3 * SECONDS_PER_DAY, 0),
        (4 * SECONDS_PER_DAY + 1, 1),
    ]
    star = make_star(
        spark,
        *(
            {"at": timestamp_at_offset(offset), "is_fraud": label}
            for offset, label in labels
        ),
    )
    assert collect_sorted_rows(
        victims.fraud_episodes(star), "episode_no", "frauds", "genuine_txns"
    ) == [(1, 2, 2), (2, 1, 0)]


def test_compromised_merchants_counts_visits_up_to_exactly_thirty_days_before_fraud(
    spark,
):
    delays = [-1, 0, 1, 30 * SECONDS_PER_DAY, 30 * SECONDS_PER_DAY + 1]
    visits = [
        {"customer_id": customer_id, "at": timestamp_at_offset(0)}
        for customer_id in range(len(delays))
    ]
    frauds = [
        {
            "customer_id": customer_id,
            "merchant_id": 2,
            "is_fraud": 1,
            "at": timestamp_at_offset(delay),
        }
        for customer_id, delay in enumerate(delays)
    ]
    result_df = victims.compromised_merchants(make_star(spark, *visits, *frauds))
    assert collect_rows(result_df, "merchant_id", "customers", "later_victims") == [
        (1, 5, 2)
    ]


def test_identities_link_cards_and_customers_transitively(spark):
    card_name_pairs = [
        (3, "Ada"),
        (2, "ADA"),
        (2, "Bo"),
        (1, "Bo"),
        (4, None),
        (5, None),
    ]
    staging_df = make_staging_df(
        spark, *({"cc_num": card, "first_name": name} for card, name in card_name_pairs)
    )
    expected = [(1, 1, 3, 2), (2, 1, 3, 2), (3, 1, 3, 2), (4, 4, 1, 0), (5, 5, 1, 0)]
    assert collect_sorted_rows(networks.cardholder_identities(staging_df)) == expected


def test_merchant_risk_matches_power_iteration_for_odd_step_count(spark):
    edges = [(0, 0), (0, 1), (1, 1), (2, 1), (2, 2), (2, 2)]
    star = make_star(
        spark,
        *(
            {"customer_id": c, "merchant_id": m, "is_fraud": int(m == 0)}
            for c, m in edges
        ),
    )
    adjacency = np.zeros((6, 6))
    for customer, merchant in edges:
        adjacency[customer, 3 + merchant] = adjacency[3 + merchant, customer] = 1
    scores = seed_scores = np.eye(6)[0]
    for _ in range(3):
        scores = 0.15 * seed_scores + 0.85 * adjacency @ (
            scores / adjacency.sum(axis=0)
        )
    result_df = networks.merchant_risk(star.facts, steps=3).orderBy("merchant_id")
    assert collect_column(result_df, "risk_score") == pytest.approx(scores[3:])


def test_customer_history_adds_version_for_reverted_value_but_not_spelling_variant(
    spark,
):
    jobs = ["baker", "BAKER ", "pilot", "baker"]
    staging_df = make_staging_df(
        spark,
        *(
            {"job": job, "trans_datetime": timestamp_at_offset(i)}
            for i, job in enumerate(jobs)
        ),
    )
    assert collect_sorted_rows(
        customer_history(staging_df), "version_no", "job", "valid_from", "valid_to"
    ) == [
        (1, "baker", timestamp_at_offset(0), timestamp_at_offset(2)),
        (2, "pilot", timestamp_at_offset(2), timestamp_at_offset(3)),
        (3, "baker", timestamp_at_offset(3), None),
    ]
