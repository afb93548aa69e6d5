"""Tests for PII pseudonymisation. All numbers, dates and addresses are synthetic."""

import re
from datetime import date, datetime
from ipaddress import ip_address

import pytest
from pyspark.sql.functions import col, lit

from cardlens.llm import queries
from cardlens.llm.feistel import permute
from cardlens.llm.pseudonyms import PII_FORMATS, pseudonymise
from tests.comparing import get_physical_plan
from tests.llm.corpus import collect_ordered_by_id, make_docs_df

VALUES = {
    "card": [
        "4111111111111111",
        "4111 1111 1111 1111",
        "5500-0000-0000-0004",
        "3782 822463 10005",
        "9792020000000001",
    ],
    "iban": [
        "DE89370400440532013000",
        "GB82 WEST 1234 5698 7654 32",
        "BE68 5390 0754 7034",
        "NO9386011117947",
    ],
    "ssn": ["078-05-1120", "667-01-0001", "899-99-9999"],
    "phone": [
        "+1 (974) 555-3436",
        "974-555-3436",
        "(974) 555-3436",
        "+19745553436",
        "+44 20 7946 0958",
    ],
    "ip_address": ["192.0.2.17", "255.255.255.255"],
    "email": [
        "Ann.Lee+9@mail2.example.com",
        "ann.lee+9@mail2.example.com",
        "bo@example.org",
        "garcía@bücher.example",
    ],
    "date": [
        "1984-02-29",
        "29.02.1984",
        "02/29/1984",
        "February 29, 1984",
        "29 February 1984",
        "1900/01/01",
    ],
}
NON_PII_TEXTS = [
    "4111111111111112 41111111111111111111 x4111111111111111 0.4111111111111111",
    "DE89370400440532013001 666-05-1120 078-00-1120 256.1.1.1 1.2.3.4.5 ann@example",
    "1985-02-29 2020-13-01 1899-12-31 31/31/2020 May 32, 2001",
]


def pseudonymise_texts(spark, texts, key="first key", restore=False):
    return collect_ordered_by_id(
        pseudonymise(make_docs_df(spark, texts), key, restore), "text"
    )


@pytest.fixture(scope="module")
def pseudonyms(spark):
    values = [value for examples in VALUES.values() for value in examples]
    docs = make_docs_df(spark, (f"😀 {value}, or «{value}»." for value in values))
    rows = sorted(pseudonymise(docs, "first key").collect())
    pseudonym_by_value = {}
    for value, row in zip(values, rows, strict=True):
        assert {pii_type: row[f"n_{pii_type}"] for pii_type in PII_FORMATS} == {
            pii_type: 2 * (value in VALUES[pii_type]) for pii_type in PII_FORMATS
        }
        pseudonym_by_value[value] = re.fullmatch(r"😀 (.*), or «\1»\.", row.text)[1]
    return pseudonym_by_value


def digits(value: str) -> str:
    return re.sub(r"\D", "", value)


def shape(value: str) -> str:
    return re.sub("[0-9]", "9", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", value)))


def test_feistel_network_is_invertible_permutation_of_mixed_radix_domain(spark):
    values = spark.range(3 * 10 * 7).selectExpr(
        "array(int(id % 3), int(id % 10), int(id % 7)) AS plain"
    )
    radices, key = lit([3, 10, 7]), lit("key")
    permuted = values.withColumn("hidden", permute(col("plain"), radices, key))
    rows = permuted.withColumn(
        "back", permute(col("hidden"), radices, key, inverse=True)
    ).collect()
    assert sorted(row.hidden for row in rows) == sorted(row.plain for row in rows)
    assert all(row.back == row.plain for row in rows)
    assert sum(row.hidden == row.plain for row in rows) < 6


def test_replaces_every_value_and_preserves_format(pseudonyms):
    assert all(value != pseudonym for value, pseudonym in pseudonyms.items())
    assert all(
        shape(value) == shape(pseudonym)
        for value, pseudonym in pseudonyms.items()
        if "February" not in value
    )


def test_pseudonyms_are_valid_for_their_pii_type(pseudonyms):
    for card in map(pseudonyms.get, VALUES["card"]):
        assert (
            sum(
                sum(divmod(int(digit) << n % 2, 10))
                for n, digit in enumerate(digits(card)[::-1])
            )
            % 10
            == 0
        )
    for iban in map(pseudonyms.get, VALUES["iban"]):
        assert (
            int(
                "".join(
                    str(int(char, 36)) for char in iban[4:].replace(" ", "") + iban[:4]
                )
            )
            % 97
            == 1
        )
    assert all(
        re.fullmatch(PII_FORMATS["ssn"].pattern, pseudonyms[value])
        for value in VALUES["ssn"]
    )
    assert all(ip_address(pseudonyms[value]) for value in VALUES["ip_address"])


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    assert len({digits(pseudonyms[value]) for value in VALUES["card"][:2]}) == 1
    assert len({digits(pseudonyms[value])[-10:] for value in VALUES["phone"][:4]}) == 1
    assert len({pseudonyms[value].lower() for value in VALUES["email"][:2]}) == 1
    date_formats = ["%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y", "%B %d, %Y", "%d %B %Y"]
    assert (
        len(
            set(
                map(
                    datetime.strptime, map(pseudonyms.get, VALUES["date"]), date_formats
                )
            )
        )
        == 1
    )


def test_restore_requires_correct_key(spark, pseudonyms):
    assert pseudonymise_texts(spark, pseudonyms.values(), restore=True) == list(
        pseudonyms
    )
    assert not set(
        pseudonymise_texts(spark, pseudonyms.values(), "other key", restore=True)
    ) & set(pseudonyms)


def test_non_pii_text_is_unchanged(spark):
    assert pseudonymise_texts(spark, NON_PII_TEXTS) == NON_PII_TEXTS


def test_replaces_adjacent_values_and_dates_in_timestamps(spark, pseudonyms):
    values = [
        "+1 (974) 555-3436",
        "192.0.2.17",
        "4111111111111111",
        "bo@example.org",
        "1984-02-29",
    ]
    expected = " ".join(map(pseudonyms.get, values)) + "T10:00:00"
    expected_date = date.fromisoformat(pseudonyms["1984-02-29"])
    assert pseudonymise_texts(
        spark, [" ".join(values) + "T10:00:00", "29/02/1984"]
    ) == [expected, f"{expected_date:%d/%m/%Y}"]


def test_replaces_iban_regardless_of_trailing_text(spark, pseudonyms):
    cases = [
        (iban, suffix)
        for iban in VALUES["iban"]
        for suffix in (" EUR", " BANK", " 100")
    ]
    assert pseudonymise_texts(spark, map("".join, cases)) == [
        pseudonyms[iban] + suffix for iban, suffix in cases
    ]


def test_non_ascii_email_does_not_leak_plaintext(pseudonyms):
    assert not re.search("garc|cher", pseudonyms["garcía@bücher.example"])


def test_sample_corpus_round_trips_without_python_udfs_or_shuffle(spark, sample_dir):
    pseudonymised = queries.pseudonymised_texts(spark, sample_dir)
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(pseudonymised))
    original_texts = collect_ordered_by_id(
        queries.read_table(spark, sample_dir, "documents"), "text"
    )
    assert (
        collect_ordered_by_id(
            pseudonymise(pseudonymised, queries.DEMO_KEY, restore=True), "text"
        )
        == original_texts
    )
    pii_pattern = re.compile(r"\S+@\S+|555-\d{4}|\d+\.\d+\.\d+\.\d+")
    before, after = (
        set(pii_pattern.findall(" ".join(texts)))
        for texts in (original_texts, collect_ordered_by_id(pseudonymised, "text"))
    )
    assert before and not before & after
