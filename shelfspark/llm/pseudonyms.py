"""Format-preserving pseudonymization of PII in Spark SQL, without a shuffle or a lookup table.

Each value is matched by regex, validated, and permuted with a keyed cipher. Its pseudonym passes the same
validation. Equal values get equal pseudonyms in every document, regardless of formatting, and distinct values
never collide, so referential integrity is preserved and anyone with the key can recover the original values.
"""

from collections.abc import Callable, Sequence
from datetime import date, timedelta
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.literals import collection_literal
from shelfspark.llm.columns import with_column_no_inline, let, unique_column_name
from shelfspark.llm.feistel import FeistelCipher

# Maps each IBAN length to the country codes that use it.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|NL",
    19: "SI",
    20: "AT|EE|LT|LU",
    21: "CH|HR|LI|LV",
    22: "BG|DE|GB|IE|RS",
    23: "AE|IL",
    24: "CZ|ES|RO|SA|SE|SK",
    25: "PT",
    26: "IS|TR",
    27: "FR|GR|IT|MC",
    28: "CY|HU|PL",
    29: "BR|UA",
    31: "MT",
}
_MONTH_NAMES = "January February March April May June July August September October November December".split()
_MONTHS = "|".join(f"{name[:3]}(?:{name[3:]})?" for name in _MONTH_NAMES)
# A date is parsed and formatted with the first of these formats that matches it.
_DATE_FORMATS = (
    "yyyy-M-d",
    "yyyy/M/d",
    "d.M.yyyy",
    "M/d/yyyy",
    "d/M/yyyy",
    "d-M-yyyy",
    "M-d-yyyy",
    "MMMM d, yyyy",
    "d MMMM yyyy",
    "MMM d, yyyy",
    "d MMM yyyy",
)
# Valid years for a calendar day: first year, step, and the radices of the two symbols that encode the year index.
_YEARS = (1900, 1, 10, 20)
_LEAP_YEARS = (1904, 4, 7, 7)

# A match must not be part of a longer word or decimal number, but a date may be followed by a time.
_BEFORE = r"(?<![0-9A-Za-z])(?<![0-9]\.)"
_AFTER = r"(?:(?=T[0-9])|(?![0-9A-Za-z]|\.[0-9]))"


class PiiType(NamedTuple):
    """A type of PII, defined by its regex pattern, its validator, and a function that pseudonymizes valid values."""

    name: str
    pattern: str
    is_valid: Callable[[Column], Column]
    pseudonym: Callable[[Column, FeistelCipher], Column]


def _replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace the n-th match of ``pattern`` with the n-th element of ``replacements``."""
    return F.array_join(
        F.zip_with(
            F.split(text, pattern), replacements, lambda a, b: F.concat_ws("", a, b)
        ),
        "",
    )


def _split_chars(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("."), 0)


def _normalize_alphanumeric(value: Column) -> Column:
    """Strip non-alphanumeric characters and lowercase the result."""
    return F.lower(F.regexp_replace(value, "[^0-9A-Za-z]", ""))


def _restore_formatting(value: Column, unformatted: Column) -> Column:
    return _replace_matches(value, "[0-9A-Za-z]", _split_chars(unformatted))


def _extract_numbers(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit("[0-9]+"), 0).cast("array<int>")


def _luhn_checksum(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    weighted_digits = F.transform(
        _split_chars(F.reverse(digits)).cast("array<int>"), weight_digit
    )
    return (
        F.aggregate(weighted_digits, F.lit(0), lambda total, value: total + value) % 10
    )


def _pseudonymize_card(value: Column, cipher: FeistelCipher) -> Column:
    """Permute a card number, preserving the two-digit network prefix and recomputing the check digit."""
    digits = _normalize_alphanumeric(value)
    network = F.left(digits, F.lit(2))
    account = F.substr(digits, F.lit(3), F.length(digits) - 3)

    def with_check_digit(payload: Column) -> Column:
        check_digit = (10 - _luhn_checksum(F.concat(payload, F.lit("0")))) % 10
        return F.concat(payload, check_digit.cast("string"))

    payload = F.concat(
        network, cipher.permute_characters(account, F.concat(F.lit("card"), network))
    )
    return _restore_formatting(value, let(payload, with_check_digit))


def _iban_checksum(iban: Column) -> Column:
    rotated = F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(4)))
    numbers = F.transform(
        _split_chars(rotated), lambda character: F.conv(character, 36, 10).cast("int")
    )
    return F.aggregate(
        numbers,
        F.lit(0),
        lambda acc, n: (acc * F.when(n < 10, 10).otherwise(100) + n) % 97,
    )


def _pseudonymize_iban(value: Column, cipher: FeistelCipher) -> Column:
    country = F.left(value, F.lit(2))

    def with_check_digits(account: Column) -> Column:
        check_digits = 98 - _iban_checksum(F.concat(country, F.lit("00"), account))
        return F.concat(
            country, F.lpad(check_digits.cast("string"), 2, "0"), F.upper(account)
        )

    account = cipher.permute_characters(
        F.substr(_normalize_alphanumeric(value), F.lit(5)),
        F.concat(F.lit("iban"), country),
    )
    return _restore_formatting(value, let(account, with_check_digits))


def _pseudonymize_ssn(value: Column, cipher: FeistelCipher) -> Column:
    """Permute within the set of valid SSNs: no part is zero, and the area is below 900 and not 666."""
    area, group, serial = (_extract_numbers(value)[index] for index in range(3))
    symbols = F.array(area - F.when(area > 666, 2).otherwise(1), group - 1, serial - 1)

    def format_ssn(parts: Column) -> Column:
        return F.format_string(
            "%03d-%02d-%04d",
            parts[0] + F.when(parts[0] >= 665, 2).otherwise(1),
            parts[1] + 1,
            parts[2] + 1,
        )

    return let(
        cipher.permute(symbols, F.lit([898, 99, 9999]), F.lit("ssn")), format_ssn
    )


def _pseudonymize_phone(value: Column, cipher: FeistelCipher) -> Column:
    """Permute a phone number, preserving a North American leading 1 or any other two-digit international prefix."""
    digits = _normalize_alphanumeric(value)
    is_international = value.startswith("+") | (F.length(digits) > 10)
    prefix_length = (
        F.when(~is_international, 0).when(digits.startswith("1"), 1).otherwise(2)
    )
    number = cipher.permute_characters(
        F.substr(digits, prefix_length + 1), F.lit("phone")
    )
    return _restore_formatting(value, F.concat(F.left(digits, prefix_length), number))


def _pseudonymize_ipv4(value: Column, cipher: FeistelCipher) -> Column:
    """Permute an IPv4 address, preserving the digit count of each octet."""

    def lower_bound(octet: Column) -> Column:
        return F.when(octet < 10, 0).when(octet < 100, 10).otherwise(100)

    octets = _extract_numbers(value)
    radices = F.transform(
        octets,
        lambda octet: F.when(octet < 10, 10).when(octet < 100, 90).otherwise(156),
    )
    permuted = cipher.permute(
        F.transform(octets, lambda octet: octet - lower_bound(octet)),
        radices,
        F.lit("ipv4"),
    )
    return F.array_join(
        F.zip_with(
            octets, permuted, lambda old, new: (lower_bound(old) + new).cast("string")
        ),
        ".",
    )


def _parse_date(value: Column) -> Column:
    return F.coalesce(*[F.try_to_date(value, fmt) for fmt in _DATE_FORMATS])


def _group_days_by_format() -> list[list[int]]:
    """Group the days of a year, encoded as ``100 * month + day``, by digit counts and whether the day is at most 12.

    Without the last criterion, 25/12 could map to 3/4, which is parsed as March. The leap day gets its own group.
    """

    def format_key(day: date) -> tuple[bool, ...]:
        return (
            day.month < 10,
            day.day < 10,
            day.day <= 12,
            (day.month, day.day) == (2, 29),
        )

    days = sorted(
        (date(2000, 1, 1) + timedelta(offset) for offset in range(366)), key=format_key
    )
    return [
        [100 * day.month + day.day for day in group]
        for _, group in groupby(days, format_key)
    ]


def _permute_day(day: Column, cipher: FeistelCipher) -> Column:
    month_day = 100 * F.month(day) + F.day(day)
    first_year, step, high_radix, low_radix = (
        F.when(month_day == 229, leap).otherwise(default)
        for default, leap in zip(_YEARS, _LEAP_YEARS)
    )
    year_index = F.floor((F.year(day) - first_year) / step)

    def permute_within_group(group: Column) -> Column:
        def decode_date(parts: Column) -> Column:
            new_year = first_year + step * (parts[0] * low_radix + parts[1])
            new_month_day = group[parts[2]]
            return F.make_date(
                new_year, (new_month_day / 100).cast("int"), new_month_day % 100
            )

        symbols = F.array(
            F.floor(year_index / low_radix),
            year_index % low_radix,
            F.array_position(group, month_day) - 1,
        )
        permuted = cipher.permute(
            symbols, F.array(high_radix, low_radix, F.size(group)), F.lit("date")
        )
        return let(permuted.cast("array<int>"), decode_date)

    groups = collection_literal(_group_days_by_format(), "array<array<int>>")
    return let(
        F.filter(groups, lambda group: F.array_contains(group, month_day))[0],
        permute_within_group,
    )


def _pseudonymize_date(value: Column, cipher: FeistelCipher) -> Column:
    """Permute within the set of dates that share a format, preserving leading zeros."""

    def extract_digit_runs(text: Column) -> Column:
        return F.regexp_extract_all(text, F.lit("[0-9]+"), 0)

    def format_date(day: Column) -> Column:
        return F.coalesce(
            *[
                F.when(F.try_to_date(value, fmt).isNotNull(), F.date_format(day, fmt))
                for fmt in _DATE_FORMATS
            ]
        )

    def restore_padding(unpadded: Column) -> Column:
        numbers = F.zip_with(
            extract_digit_runs(unpadded),
            extract_digit_runs(value),
            lambda new, old: F.lpad(new, F.length(old), "0"),
        )
        return _replace_matches(unpadded, "[0-9]+", numbers)

    return let(
        let(
            let(_parse_date(value), lambda day: _permute_day(day, cipher)), format_date
        ),
        restore_padding,
    )


def _pseudonymize_email(value: Column, cipher: FeistelCipher) -> Column:
    """Lowercase and permute the local part of an email address, preserving the domain."""
    local_part = F.substring_index(value, "@", 1)
    domain = F.concat(F.lit("@"), F.substring_index(value, "@", -1))
    return F.concat(
        _restore_formatting(
            local_part,
            cipher.permute_characters(
                _normalize_alphanumeric(local_part), F.lower(domain)
            ),
        ),
        domain,
    )


EMAIL = PiiType(
    "email",
    r"[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}+@(?:[A-Za-z0-9-]{1,63}+\.){1,8}[A-Za-z]{2,24}",
    lambda value: F.length(value) <= 254,
    _pseudonymize_email,
)
IBAN = PiiType(
    "iban",
    "|".join(
        rf"(?:{codes})\d\d(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, codes in _IBAN_COUNTRIES.items()
    ),
    lambda value: _iban_checksum(_normalize_alphanumeric(value)) == 1,
    _pseudonymize_iban,
)
CARD = PiiType(
    "card",
    # Exclude a leading group that looks like a year, which would misalign the match with the card number after it.
    r"\d{13,19}|(?!19|20)\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
    lambda value: _luhn_checksum(_normalize_alphanumeric(value)) == 0,
    _pseudonymize_card,
)
SSN = PiiType(
    "ssn",
    r"\d{3}-\d\d-\d{4}",
    lambda value: ~value.rlike("^(000|666|9)|-00-|-0000"),
    _pseudonymize_ssn,
)
IPV4 = PiiType(
    "ipv4",
    r"\d{1,3}(?:\.\d{1,3}){3}",
    lambda value: (F.array_max(_extract_numbers(value)) <= 255)
    & ~value.rlike(r"\b0\d"),
    _pseudonymize_ipv4,
)
DATE = PiiType(
    "date",
    r"\d{4}[-/]\d\d?[-/]\d\d?|\d\d?[-./]\d\d?[-./]\d{4}"
    rf"|(?:{_MONTHS}) \d\d?, \d{{4}}|\d\d? (?:{_MONTHS}) \d{{4}}",
    lambda value: F.year(_parse_date(value)).between(1900, 2099),
    _pseudonymize_date,
)
PHONE = PiiType(
    "phone",
    r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[.-]\d{3}[.-])\d{4}"
    r"|\+1(?:[ .-]?\d){10}|\+[2-9](?:[ .()-]{0,2}\d){7,14}",
    lambda value: F.length(_normalize_alphanumeric(value)).between(8, 15),
    _pseudonymize_phone,
)
PII_TYPES = (EMAIL, IBAN, CARD, SSN, IPV4, DATE, PHONE)


def _rewritten(
    text: Column, cipher: FeistelCipher, pii_types: Sequence[PiiType]
) -> Column:
    """Return a struct of the ``text`` with all valid PII values permuted, and the substituted ``pseudonyms``."""
    combined_pattern = (
        f"{_BEFORE}(?:{'|'.join(pii_type.pattern for pii_type in pii_types)}){_AFTER}"
    )

    def build_replacement(value: Column) -> Column:
        def make_entry(name: str | None, new_value: Column) -> Column:
            return F.struct(
                F.lit(name).cast("string").alias("kind"), new_value.alias("value")
            )

        def try_pseudonymize(pii_type: PiiType) -> Column:
            replaced = F.when(
                pii_type.is_valid(value),
                make_entry(pii_type.name, pii_type.pseudonym(value, cipher)),
            )
            return F.when(value.rlike(f"^(?:{pii_type.pattern})$"), replaced)

        return F.coalesce(*map(try_pseudonymize, pii_types), make_entry(None, value))

    def apply_replacements(entries: Column) -> Column:
        new_text = F.when(
            F.size(entries) > 0,
            _replace_matches(text, combined_pattern, entries["value"]),
        ).otherwise(text)
        replaced = F.filter(entries, lambda entry: entry["kind"].isNotNull())
        return F.struct(new_text.alias("text"), replaced.alias("pseudonyms"))

    # Every PII type contains a digit or "@", and prefiltering on those is far cheaper than running the full patterns.
    matches = F.regexp_extract_all(
        F.when(text.rlike("[0-9@]"), text).otherwise(""), F.lit(combined_pattern), 0
    )
    return let(F.transform(matches, build_replacement), apply_replacements)


def pseudonymize(
    docs: DataFrame,
    key: str,
    pii_types: Sequence[PiiType] = PII_TYPES,
    text_col: str = "text",
) -> DataFrame:
    """Pseudonymize the text column and add ``pseudonyms``, the ``kind`` and new ``value`` of each replacement.

    When matches overlap, the leftmost takes precedence, then the PII type listed first. Values that fail validation
    are left unchanged. Null text and text without PII are unchanged and get an empty array. Duplicate rows produce
    identical output. Ambiguous dates are parsed month-first if they use slashes and day-first if they use dashes.
    """
    temp_col = unique_column_name(docs, "rewritten")
    return (
        with_column_no_inline(
            docs, temp_col, _rewritten(F.col(text_col), FeistelCipher(key), pii_types)
        )
        .withColumns(
            {
                text_col: F.col(temp_col)["text"],
                "pseudonyms": F.col(temp_col)["pseudonyms"],
            }
        )
        .drop(temp_col)
    )


def depseudonymize(
    docs: DataFrame,
    key: str,
    pii_types: Sequence[PiiType] = PII_TYPES,
    text_col: str = "text",
) -> DataFrame:
    """Restore the values that ``pseudonymize`` replaced with the same key and PII types. Nulls are preserved.

    The round trip is exact, except that email local parts are lowercased, and an abbreviated month whose pseudonym
    was May is spelt out in full. A wrong key produces different valid values rather than an error.
    """
    return docs.withColumn(
        text_col,
        _rewritten(F.col(text_col), FeistelCipher(key, inverse=True), pii_types)[
            "text"
        ],
    )
