"""Test data quality checks on rows with known defects."""

import math
from decimal import Decimal

import pytest

from cardlens.quality.drift import compute_drift
from cardlens.quality.staging import deduplicate, validate
from cardlens.quality.star import (
    BrokenStarError,
    check_constraints,
    reconcile,
    require_valid_keys,
)
from cardlens.schema import CUSTOMER_TABLE, FACT_TABLE
from cardlens.star.model import Star
from tests.tables import (
    collect_column,
    collect_sorted_rows,
    make_staging_df,
    make_star,
    make_table_df,
)


def test_constraints_flag_duplicate_or_null_primary_keys_and_orphans_but_allow_null_foreign_keys(
    spark,
):
    records = {
        CUSTOMER_TABLE: [
            {"customer_id": customer_id} for customer_id in (5, 5, 6, None)
        ],
        FACT_TABLE: [
            {"transaction_id": i, "customer_id": customer_id}
            for i, customer_id in enumerate((5, 8, 8, 7, None))
        ],
    }
    star = Star(lambda name: make_table_df(spark, name, records.get(name, [])))
    violations_df = check_constraints(star).filter("violations > 0")
    assert collect_sorted_rows(violations_df) == [
        ("fk_customer", 4, 3, 7),
        ("pk_dim_customer", 4, 3, 5),
    ]
    with pytest.raises(BrokenStarError, match="fk_customer: 3"):
        require_valid_keys(star)


def test_invalid_row_is_quarantined_once_with_all_reasons(spark, warehouse):
    clean_table = warehouse.table("clean")
    quarantine_table = warehouse.table("quarantine")
    staging_df = make_staging_df(
        spark,
        {},
        {"state": "AA  ", "dob": None},
        {"street": None, "dob": "", "gender": "FF"},
    )
    validate(staging_df, clean_table, quarantine_table)
    assert collect_column(quarantine_table.read(), "reasons") == [
        ["no_customer_key", "bad_dob", "too_long"]
    ]
    assert collect_sorted_rows(
        clean_table.read().union(quarantine_table.read().drop("reasons"))
    ) == collect_sorted_rows(staging_df)


def test_deduplicate_keeps_whole_rows_and_leaves_no_duplicates(spark):
    null_key_rows = [{"trans_num": None, "job": job} for job in ("a", "a", "A")]
    staging_df = make_staging_df(
        spark,
        {"amt": 99, "job": "loses"},
        {"is_fraud": 1, "amt": None, "job": "wins"},
        *null_key_rows
    )
    deduplicated_df = deduplicate(staging_df)
    assert collect_sorted_rows(deduplicated_df, "job", "amt", "copies") == [
        ("A", "10.00", 1),
        ("a", "10.00", 2),
        ("wins", None, 2),
    ]
    assert collect_column(deduplicate(deduplicated_df), "copies") == [1, 1, 1]


def test_drift_detects_increased_null_rate_but_ignores_spelling_variants(spark):
    star = make_star(
        spark, *[{"at": "2019-01-05 22:00", "gender": "F", "state": "AA"}] * 9
    )
    staging_df = make_staging_df(
        spark, *[{"state": "aa "}] * 9, *[{"gender": None}] * 10
    )
    drift_by_feature = {
        row.trait: row for row in compute_drift(staging_df, star).collect()
    }
    gender_drift = drift_by_feature.pop("gender")
    assert gender_drift[1:] == (
        pytest.approx(0.475 * math.log(21)),
        "changed",
        None,
        0,
        Decimal("52.63"),
    )
    assert {(row.psi, row.verdict) for row in drift_by_feature.values()} == {
        (0, "stable")
    }


def test_reconcile_compares_full_sets_of_amounts_and_labels(spark):
    cases = {
        "amount_differs": ([(1, 0), (2, 0), (3, 0)], [(1, 0), (3, 0), (3, 0)]),
        "label_differs": ([(7, 7), (7, 0)], [(7, 8), (7, 0)]),
        "count_differs": ([(None, None)], [(None, None)] * 4),
        "equal": (
            [(1, 0), (2, 1), (2, None), (2, 2), (2, 2)],
            [(2, 0), (1, 1), (1, None), (1, 2), (1, 2)],
        ),
    }
    staging_rows, fact_rows = (
        [
            {"trans_num": status, "amt": amount, "amount": amount, "is_fraud": label}
            for status, sides in cases.items()
            for amount, label in sides[side]
        ]
        for side in (0, 1)
    )
    actual_df = reconcile(
        make_staging_df(spark, *staging_rows),
        make_table_df(spark, FACT_TABLE, fact_rows),
    )
    expected = sorted((status, *map(len, sides)) for status, sides in cases.items())
    assert (
        collect_sorted_rows(actual_df, "status", "staging_rows", "fact_rows")
        == expected
    )
