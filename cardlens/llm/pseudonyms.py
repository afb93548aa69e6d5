"""Format-preserving pseudonymisation of PII.

Each value that passes its format's validation is mapped to a valid value of the same format by a keyed Feistel
network. The mapping is deterministic across documents and runs, has no collisions, and needs no lookup table or
shuffle. Only built-in Spark functions are used.

Anyone with the key can reverse the pseudonyms, and a digest of the key that works just as well appears in the query
plan. Treat event logs as being as sensitive as the key.
"""

from collections.abc import Callable
from datetime import date
from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    array_repeat,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    floor,
    format_string,
    left,
    lit,
    lpad,
    pmod,
    regexp_extract_all,
    reverse,
    size,
    split,
    struct,
    substr,
    transform,
    try_to_date,
    when,
    zip_with,
)

from cardlens.llm.feistel import bind, permute

# Takes digits and their radices, and returns the permuted digits.
Permutation = Callable[[Column, Column], Column]

_MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
# Countries whose IBAN ends with a full group of four, keyed by the number of groups after the check digits. Only
# that count distinguishes the last group from a following uppercase word, such as a currency code.
IBAN_GROUPS = {
    3: "BE",
    4: "AT|BA|EE|KZ|LT|LU|MN|XK",
    5: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    6: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    7: "LC",
}
_IBAN_GROUP = "(?: ?[A-Z0-9]{4})"
_IBAN_FORMS = (
    *(
        rf"(?:{countries})\d\d{_IBAN_GROUP}{{{groups}}}"
        for groups, countries in IBAN_GROUPS.items()
    ),
    rf"[A-Z][A-Z]\d\d{_IBAN_GROUP}{{2,7}} ?[A-Z0-9]{{1,4}}",
)
# (regex, date format) pairs in priority order. The first that matches and parses to a valid date is used.
DATE_FORMATS = (
    (r"\d{4}-\d\d-\d\d", "yyyy-MM-dd"),
    (r"\d{4}/\d\d/\d\d", "yyyy/MM/dd"),
    (r"\d\d/\d\d/\d{4}", "MM/dd/yyyy"),
    (r"\d\d/\d\d/\d{4}", "dd/MM/yyyy"),
    (r"\d\d?/\d\d?/\d{4}", "M/d/yyyy"),
    (r"\d\d?/\d\d?/\d{4}", "d/M/yyyy"),
    (r"\d\d\.\d\d\.\d{4}", "dd.MM.yyyy"),
    (r"\d\d?\.\d\d?\.\d{4}", "d.M.yyyy"),
    (rf"{_MONTH} \d\d?, \d{{4}}", "MMMM d, yyyy"),
    (rf"\d\d? {_MONTH} \d{{4}}", "d MMMM yyyy"),
)
# Dates are permuted within a range of 270 * 271 days (about 200 years) starting at this date.
MIN_DATE = date(1900, 1, 1)
_DAY_RADICES = [270, 271]


def pseudonymise(docs: DataFrame, key: str, restore: bool = False) -> DataFrame:
    """Return ``doc_id``, the pseudonymised ``text``, and a replacement count per PII type, such as ``n_card``.

    Matches that fail validation are left unchanged. With ``restore``, pseudonyms created with ``key`` are reversed.
    This recovers the original text, except that a date may come back with different zero padding, or incorrect if
    it was written day first with slashes. A value can map to itself by chance: for dates, one in 73,170.

    Null and empty texts are unchanged, with counts of 0. Duplicate rows and rows with a null id each produce their
    own output row, empty input produces no rows, and other columns are ignored.
    """
    if not key:
        raise ValueError("The key must not be empty")
    key_digest = sha256(key.encode()).hexdigest()

    def build_replacement(value: Column) -> Column:
        return coalesce(
            *(
                _try_pseudonymise(value, pii_type, key_digest, restore)
                for pii_type in PII_FORMATS
            ),
            _match_struct(None, value),
        )

    candidates = regexp_extract_all("text", lit(_CANDIDATE_PATTERN), 0)
    matches_df = docs.select(
        "doc_id", "text", transform(candidates, build_replacement).alias("found")
    )
    replaced_text = _replace_matches(
        col("text"), _CANDIDATE_PATTERN, col("found.value")
    )
    pii_types = coalesce(col("found.kind"), array())
    return matches_df.select(
        "doc_id",
        when(size("found") > 0, replaced_text).otherwise(col("text")).alias("text"),
        *(
            (size(pii_types) - size(array_remove(pii_types, pii_type)))
            .cast("long")
            .alias(f"n_{pii_type}")
            for pii_type in PII_FORMATS
        ),
    )


def _try_pseudonymise(
    value: Column, pii_type: str, key_digest: str, restore: bool
) -> Column:
    """Return a struct of the PII type and pseudonym if ``value`` is a valid ``pii_type``, otherwise null."""
    pattern, pseudonym_fn = PII_FORMATS[pii_type]
    pseudonym = pseudonym_fn(
        value,
        lambda digits, radices: permute(
            digits, radices, lit(f"{key_digest}|{pii_type}"), restore
        ),
    )
    return when(
        value.rlike(f"^(?:{pattern})$"),
        bind(pseudonym, lambda x: when(x.isNotNull(), _match_struct(pii_type, x))),
    )


def _match_struct(pii_type: str | None, value: Column) -> Column:
    return struct(lit(pii_type).cast("string").alias("kind"), value.alias("value"))


def _extract_matches(value: Column, pattern: str) -> Column:
    return regexp_extract_all(value, lit(pattern), 0)


def _extract_ints(value: Column, pattern: str = r"\d") -> Column:
    return _extract_matches(value, pattern).cast("array<int>")


def _replace_matches(value: Column, pattern: str, replacements: Column) -> Column:
    """Replace the matches of ``pattern`` in ``value`` with ``replacements``, in order."""
    return array_join(
        zip_with(
            split(value, pattern),
            replacements,
            lambda segment, replacement: concat_ws("", segment, replacement),
        ),
        "",
    )


def _permute_digits_after(
    digits: Column, prefix_length: Column | int, permutation: Permutation
) -> Column:
    """Permute ``digits``, preserving the first ``prefix_length`` of them."""
    suffix_length = size(digits) - prefix_length
    permuted = permutation(
        F.slice(digits, prefix_length + 1, suffix_length),
        array_repeat(lit(10), suffix_length),
    )
    return concat(F.slice(digits, 1, prefix_length), permuted)


def _pseudonymise_card(value: Column, permutation: Permutation) -> Column:
    """Pseudonymise a Luhn-valid card number, keeping the first (network) digit and recomputing the check digit."""

    def with_check_digit(payload: Column) -> Column:
        doubled = lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
        terms = transform(
            reverse(payload),
            lambda digit, i: when(i % 2 == 0, doubled[digit]).otherwise(digit),
        )
        return array_append(
            payload, pmod(-aggregate(terms, lit(0), lambda acc, x: acc + x), lit(10))
        )

    payload = _extract_ints(value, r"\d(?!$)")
    digits = bind(_permute_digits_after(payload, 1, permutation), with_check_digit)
    return when(
        with_check_digit(payload) == _extract_ints(value),
        _replace_matches(value, r"\d", digits),
    )


def _pseudonymise_iban(value: Column, permutation: Permutation) -> Column:
    """Pseudonymise an IBAN with valid check digits and recompute them. The country code and other letters are kept."""

    def with_check_digits(account: Column) -> Column:
        country = left(value, lit(2))
        chars = _extract_matches(concat(account, country, lit("00")), r"\w")
        numbers = transform(chars, lambda char: conv(char, 36, 10).cast("int"))
        remainder = aggregate(
            numbers,
            lit(0),
            lambda acc, n: (acc * when(n > 9, 100).otherwise(10) + n) % 97,
        )
        return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), account)

    old_account = substr(value, lit(5))
    new_account = _replace_matches(
        old_account,
        r"\d",
        _permute_digits_after(_extract_ints(old_account), 0, permutation),
    )
    return when(
        with_check_digits(old_account) == value, bind(new_account, with_check_digits)
    )


def _pseudonymise_ssn(value: Column, permutation: Permutation) -> Column:
    """Pseudonymise a US SSN within the valid ranges: area 1-899 except 666, group 1-99 and serial 1-9999."""

    def format_ssn(ranks: Column) -> Column:
        area = ranks[0] + when(ranks[0] >= 665, 2).otherwise(1)
        return format_string("%03d-%02d-%04d", area, ranks[1] + 1, ranks[2] + 1)

    ranks = transform(
        _extract_ints(value, r"\d+"),
        lambda n, i: n - when((i == 0) & (n > 666), 2).otherwise(1),
    )
    return bind(permutation(ranks, lit([898, 99, 9999])), format_ssn)


def _pseudonymise_phone(value: Column, permutation: Permutation) -> Column:
    """Permute the last nine digits of a North American number. Others keep the first three, for the country code."""
    digits = _extract_ints(value)
    prefix_length = when(value.rlike(r"^\+[2-9]"), 3).otherwise(size(digits) - 9)
    return _replace_matches(
        value, r"\d", _permute_digits_after(digits, prefix_length, permutation)
    )


def _pseudonymise_ip_address(value: Column, permutation: Permutation) -> Column:
    """Pseudonymise an IPv4 address. Each octet keeps its number of digits and stays below 256."""
    octets = _extract_ints(value, r"\d+")
    lower_bounds = transform(
        octets, lambda n: when(n < 10, 0).when(n < 100, 10).otherwise(100)
    )
    radices = transform(
        octets, lambda n: when(n < 10, 10).when(n < 100, 90).otherwise(156)
    )
    return _replace_matches(
        value,
        r"\d+",
        _permute_within_ranges(octets, lower_bounds, radices, permutation),
    )


def _pseudonymise_email(value: Column, permutation: Permutation) -> Column:
    """Map letters to letters of the same case and digits to digits. Accented letters and the TLD are kept."""
    char_pattern = r"[A-Za-z0-9](?=.*\.)"
    codes = transform(_extract_matches(value, char_pattern), lambda char: F.ascii(char))
    zero, upper_a, lower_a = map(ord, "0Aa")
    lower_bounds = transform(
        codes,
        lambda code: when(code < upper_a, zero)
        .when(code < lower_a, upper_a)
        .otherwise(lower_a),
    )
    radices = transform(codes, lambda code: when(code < upper_a, 10).otherwise(26))
    permuted = _permute_within_ranges(codes, lower_bounds, radices, permutation)
    return _replace_matches(
        value, char_pattern, transform(permuted, lambda code: F.char(code))
    )


def _permute_within_ranges(
    numbers: Column, lower_bounds: Column, radices: Column, permutation: Permutation
) -> Column:
    permuted = permutation(
        zip_with(numbers, lower_bounds, lambda n, low: n - low), radices
    )
    return zip_with(permuted, lower_bounds, lambda n, low: n + low)


def _pseudonymise_date(value: Column, permutation: Permutation) -> Column:
    """Pseudonymise a valid date in the supported range. It maps to the same new date regardless of its format."""

    def try_parse(pattern: str, date_format: str) -> Column:
        day_offset = datediff(try_to_date(value, date_format), lit(MIN_DATE))
        is_valid = value.rlike(f"^{pattern}$") & day_offset.isNotNull()
        return when(
            is_valid, struct(day_offset.alias("day"), lit(date_format).alias("as"))
        )

    def permute_and_format(parsed: Column) -> Column:
        high_radix, low_radix = _DAY_RADICES
        digits = permutation(
            array(floor(parsed["day"] / low_radix), parsed["day"] % low_radix),
            lit(_DAY_RADICES),
        )
        new_date = date_add(
            lit(MIN_DATE),
            bind(digits, lambda permuted: permuted[0] * low_radix + permuted[1]),
        )
        return when(
            parsed["day"].between(0, high_radix * low_radix - 1),
            call_function("date_format", new_date, parsed["as"]),
        )

    return bind(
        coalesce(*(try_parse(*fmt) for fmt in DATE_FORMATS)), permute_and_format
    )


class PiiFormat(NamedTuple):
    """The regex for a PII type and its pseudonymisation function, which returns null for an invalid value."""

    pattern: str
    pseudonym: Callable[[Column, Permutation], Column]


PII_FORMATS = {
    "email": PiiFormat(
        rf"[{_LATIN}\d][{_LATIN}\d_.%+-]{{0,63}}+@(?:[{_LATIN}\d-]{{1,63}}+\.){{1,8}}[A-Za-z]{{2,24}}",
        _pseudonymise_email,
    ),
    "iban": PiiFormat("|".join(_IBAN_FORMS), _pseudonymise_iban),
    "card": PiiFormat(
        r"[1-9]\d{3}(?:\d{12}|(?:[ -]\d{4}){3})|[2-6]\d{3}(?:\d{9,15}|[ -]\d{6}[ -]\d{4,5})",
        _pseudonymise_card,
    ),
    "ssn": PiiFormat(
        r"(?!000|666)[0-8]\d\d-(?!00)\d\d-(?!0000)\d{4}", _pseudonymise_ssn
    ),
    "ip_address": PiiFormat(rf"{_OCTET}(?:\.{_OCTET}){{3}}", _pseudonymise_ip_address),
    "date": PiiFormat("|".join(dict(DATE_FORMATS)), _pseudonymise_date),
    "phone": PiiFormat(
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
        r"|\+1 ?\d{3} ?\d{3}[ -]?\d{4}"
        r"|\+[2-9](?:[ ()-]{0,2}\d){7,14}",
        _pseudonymise_phone,
    ),
}

# A match must not be part of a longer word or dotted number, but may be followed by the time part of a timestamp.
# The lookahead skips ordinary words early, instead of trying every format on them.
_CANDIDATE_PATTERN = (
    rf"(?<![A-Za-z0-9])(?=[{_LATIN}]{{0,64}}+(?:[\d(_%+@-]|\.\w)|{_MONTH} )(?<!\d\.)"
    rf"(?:{'|'.join(fmt.pattern for fmt in PII_FORMATS.values())})"
    r"(?:(?![A-Za-z0-9]|\.\d)|(?=T\d\d:))"
)
