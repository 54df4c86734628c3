"""Tests that pseudonymization preserves format, validity and linkability. All PII here is synthetic."""

import re
from datetime import datetime, timedelta
from ipaddress import IPv4Address
from itertools import product

import pytest
from pyspark.sql import functions as F

from shelfspark.execution import stored
from shelfspark.llm.feistel import FeistelCipher
from shelfspark.llm.pseudonyms import pseudonymize, depseudonymize
from shelfspark.llm.queries import pseudonymized_documents
from shelfspark.llm.tables import read_corpus_table
from tests.builders import create_df, rows
from tests.llm.corpora import (
    assert_native_plan,
    documents,
    generate_text,
    with_conflicting_columns,
)

# Each inner list holds format variants of the same value.
PII_FORMAT_VARIANTS = {
    "card": [
        ["4111111111111111", "4111 1111 1111 1111", "4111-1111-1111-1111"],
        ["3782 822463 10005"],
    ],
    "iban": [
        ["DE89370400440532013000", "DE89 3704 0044 0532 0130 00"],
        ["GB82 WEST 1234 5698 7654 32"],
    ],
    "ssn": [[f"{area:03d}-01-0001"] for area in (1, 665, 667, 899)],
    "phone": [
        ["+1 (212) 555-0100", "212-555-0100", "1-212-555-0100", "+12125550100"],
        ["+44 20 7946 0958"],
    ],
    "ipv4": [["192.0.2.55"], ["255.255.10.0"]],
    "email": [["ann.lee7@example.com", "Ann.Lee7@example.com"]],
    "date": [
        ["1984-03-25", "25.03.1984", "03/25/1984", "March 25, 1984", "25 March 1984"],
        ["2000-02-29"],
    ],
}
DATE_FORMATS = ["%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y", "%B %d, %Y", "%d %B %Y"]
NON_PII_SAMPLES = [
    *"4111111111111112 DE88370400440532013000 666-01-0001 123-00-4567 256.1.1.1 1.2.3.4.5 01.2.3.4 2023-02-29".split(),
    *"1850-01-01 x4111111111111111 0.4111111111111111 2125550100 @example.com 3.14".split(),
]


def luhn_passes(value: str) -> bool:
    digits = re.findall(r"\d", value)[::-1]
    return (
        sum(
            sum(divmod(int(digit) * (1 + position % 2), 10))
            for position, digit in enumerate(digits)
        )
        % 10
        == 0
    )


def shape(value: str) -> str:
    return re.sub("[A-Za-z]", "a", re.sub(r"\d", "9", value))


def rewritten(spark, texts, key="test key", **options) -> list:
    return (
        pseudonymize(documents(spark, *texts), key, **options)
        .orderBy("doc_id")
        .collect()
    )


@pytest.fixture(scope="module")
def pseudonyms(spark) -> dict[str, tuple]:
    values = [
        value
        for groups in PII_FORMAT_VARIANTS.values()
        for group in groups
        for value in group
    ]
    result_rows = rewritten(spark, [f"é: {value}, or {value}." for value in values])
    assert all(
        row.text == "é: {0}, or {0}.".format(row.pseudonyms[0].value)
        for row in result_rows
    )
    return {value: tuple(row.pseudonyms[0]) for value, row in zip(values, result_rows)}


@pytest.mark.parametrize("radices", [[10, 10, 10], [3, 26, 7, 2], [17]])
def test_feistel_cipher_is_a_distinct_permutation_per_key_and_tweak(spark, radices):
    domain = [list(symbols) for symbols in product(*map(range, radices))]
    key_tweak_pairs = [("a", "x"), ("b", "x"), ("a", "y")]
    permuted_cols = [
        FeistelCipher(key).permute(F.col("symbols"), F.lit(radices), F.lit(tweak))
        for key, tweak in key_tweak_pairs
    ]
    results = list(
        zip(
            *create_df(spark, "symbols array<int>", [(symbols,) for symbols in domain])
            .select(permuted_cols)
            .collect()
        )
    )
    assert all(sorted(result) == domain for result in results)
    assert (
        len(radices) == 1
        or len({str(result) for result in [tuple(domain), *results]}) == 4
    )


@pytest.mark.parametrize(
    "kind", [kind for kind in PII_FORMAT_VARIANTS if kind != "date"]
)
def test_format_variants_share_a_pseudonym_and_preserve_format(pseudonyms, kind):
    for group in PII_FORMAT_VARIANTS[kind]:
        replacements = [pseudonyms[value][1] for value in group]
        assert {pseudonyms[value][0] for value in group} == {kind} and not set(
            replacements
        ) & set(group)
        assert list(map(shape, replacements)) == list(map(shape, group))
        assert (
            len(
                {
                    re.sub(r"\W", "", value)[-10 if kind == "phone" else 0 :]
                    for value in replacements
                }
            )
            == 1
        )


def test_pseudonyms_pass_validation_for_their_pii_type(pseudonyms):
    replacements = {
        kind: [pseudonyms[value][1] for group in groups for value in group]
        for kind, groups in PII_FORMAT_VARIANTS.items()
    }
    assert all(map(luhn_passes, replacements["card"])) and all(
        map(IPv4Address, replacements["ipv4"])
    )
    assert not any(
        re.match("000|666|9|...-00|.*0000", value) for value in replacements["ssn"]
    )
    for iban in (value.replace(" ", "") for value in replacements["iban"]):
        assert (
            iban.isupper()
            and int("".join(str(int(symbol, 36)) for symbol in iban[4:] + iban[:4]))
            % 97
            == 1
        )
    parsed_dates = {
        datetime.strptime(value, date_format)
        for value, date_format in zip(replacements["date"], DATE_FORMATS)
    }
    assert len(parsed_dates) == 1 and parsed_dates != {datetime(1984, 3, 25)}


def test_card_pseudonyms_do_not_collide(spark):
    cards = list(filter(luhn_passes, map(str, range(4 * 10**15, 4 * 10**15 + 10_000))))
    replacements = [row.text for row in rewritten(spark, cards)]
    assert len(set(replacements) - set(cards)) == len(cards) == 1000 and all(
        map(luhn_passes, replacements)
    )


def test_dates_preserve_digit_counts_and_day_month_order(spark):
    dates = [datetime(2000, 1, 1) + timedelta(offset) for offset in range(366)]
    date_strings = [
        (
            f"{date.day}/{date.month}/2000"
            if date.day > 12
            else f"{date.month}/{date.day}/2000"
        )
        for date in dates
    ]
    (row,) = rewritten(spark, [" ".join(date_strings)])
    replacements = row.text.split()
    assert list(map(shape, replacements)) == list(map(shape, date_strings)) and len(
        set(replacements)
    ) == len(dates)
    assert [int(value.split("/")[0]) > 12 for value in replacements] == [
        date.day > 12 for date in dates
    ]
    assert len({value[-4:] for value in replacements}) > 100


def test_depseudonymize_restores_original_values(spark):
    dates = [
        datetime(1900, 1, 1) + timedelta(offset)
        for offset in [*range(0, 73_048, 367), 73_048]
    ]
    date_strings = [
        date.strftime(date_format)
        for date in dates
        for date_format in [*DATE_FORMATS, "%d/%m/%Y", "%m-%d-%Y"]
    ]
    values = [
        value
        for groups in PII_FORMAT_VARIANTS.values()
        for group in groups
        for value in group
        if value[0] != "A"
    ]
    texts = [
        *values,
        *date_strings,
        "Oct 3, 2001",
        "17 Dec 1999",
        "5.03.1984",
        "1904-2-29",
        "29.02.2096",
    ]
    pseudonymized_df = stored(
        pseudonymize(documents(spark, *texts, "", None), "test key")
    )
    restored_rows = rows(
        depseudonymize(pseudonymized_df, "test key"), "doc_id", "text", "pseudonyms"
    )
    assert [text for _, text, _ in restored_rows] == [*texts, "", None]
    assert sum(
        text == entries[0].value for _, text, entries in restored_rows[:-2]
    ) <= 2 * len(DATE_FORMATS)


def test_detects_card_number_preceded_by_a_year(spark, pseudonyms):
    card = "4111 1111 1111 1111"
    assert [row.text for row in rewritten(spark, [f"12/2026 {card}"])] == [
        f"12/2026 {pseudonyms[card][1]}"
    ]


def test_invalid_values_nulls_and_plain_text_are_unchanged(spark):
    texts = [*NON_PII_SAMPLES, "", None, "9" * 200_000, "a." * 100_000 + "@"]
    assert [(row.text, row.pseudonyms) for row in rewritten(spark, texts)] == [
        (text, []) for text in texts
    ]


def test_handles_long_text_duplicates_conflicting_columns_and_a_different_key(
    spark, pseudonyms
):
    filler = generate_text(1, 100_000)
    docs_df = with_conflicting_columns(
        documents(spark, f"{filler} 192.0.2.55"), "pseudonyms"
    )
    result_df = pseudonymize(docs_df.union(docs_df), "another key")
    first, second = result_df.collect()
    assert (
        first == second
        and first.text == f"{filler} {first.pseudonyms[0].value}"
        and result_df.columns == docs_df.columns
    )
    assert first.pseudonyms[0].value not in ("192.0.2.55", pseudonyms["192.0.2.55"][1])
    assert_native_plan(result_df, shuffles=0)
    assert rewritten(spark, []) == []


def test_only_invalid_card_numbers_remain_unchanged_in_sample_corpus(spark, sample_dir):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\(\d{3}\) \d{3}-\d{4}|\b\d{16}\b|\b\d+\.\d+\.\d+\.\d+"
    )
    original_texts = dict(
        rows(read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text")
    )
    result_rows = rows(
        pseudonymized_documents(spark, sample_dir), "doc_id", "text", "has_pii"
    )
    assert len(result_rows) == len(original_texts) and any(
        has_pii for *_, has_pii in result_rows
    )
    for doc_id, text, has_pii in result_rows:
        candidates = set(pii_pattern.findall(original_texts[doc_id]))
        invalid_cards = {
            value for value in candidates if value.isdigit() and not luhn_passes(value)
        }
        assert (
            has_pii == (candidates != invalid_cards) == (text != original_texts[doc_id])
        )
        assert candidates & set(pii_pattern.findall(text)) == invalid_cards
