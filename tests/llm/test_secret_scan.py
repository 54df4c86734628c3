"""Tests for secret detection rules, format inference and redaction. All credentials here are fake."""

import hashlib
import math
import random
import re
from string import ascii_letters, ascii_uppercase, digits

import pytest

from shelfspark.llm.automata import infer_automaton
from shelfspark.llm.queries import secret_spans
from shelfspark.llm.secret_scan import infer_formats, train_secret_scanner
from shelfspark.llm.tables import SCHEMAS, read_corpus_table
from tests.builders import create_df, rows
from tests.llm.corpora import documents, generate_text, with_conflicting_columns

REFERENCE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def generate_fake_secret(
    seed: int, prefix: str, length: int = 24, alphabet: str = ascii_letters + digits
) -> str:
    return prefix + "".join(random.Random(seed).choices(alphabet, k=length))


def reference_spans(text: str | None, whole: bool = False) -> list[tuple]:
    spans = [
        (kind, *match.span(0 if whole else group))
        for kind, pattern, group, min_length in REFERENCE_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def scanner(spark):
    """Train a scanner on text whose secret assignments contain custom-format keys and long ordinary words."""
    training_texts = [
        f"{generate_text(seed)} api_key = '{generate_fake_secret(seed, 'acme_')}' password={generate_text(seed, 5).replace(' ', '')}"
        for seed in range(60)
    ]
    return train_secret_scanner(
        with_conflicting_columns(
            documents(spark, *training_texts, *training_texts, None, ""),
            "label",
            "value",
        )
    )


def scan_texts(spark, scanner, *texts) -> list[list[tuple]]:
    result_rows = (
        documents(spark, *texts)
        .select("doc_id", scanner.spans("text"))
        .orderBy("doc_id")
        .collect()
    )
    return [[tuple(span) for span in spans] for _, spans in result_rows]


def test_state_merging_preserves_fixed_prefix_and_collapses_random_suffix():
    examples = [generate_fake_secret(seed, "key_", 20, digits) for seed in range(200)]
    automaton = infer_automaton(examples)
    assert len(automaton.moves) == 5 and automaton == infer_automaton(examples[::-1])
    assert all(
        sum(2**-bits for bits in state.values()) == pytest.approx(1)
        for state in automaton.bits
    )
    assert automaton.cost(
        generate_fake_secret(999, "key_", 20, digits)
    ) == pytest.approx(20 * math.log2(10) + 6, abs=2)
    assert {
        automaton.cost(invalid_key)
        for invalid_key in ["yek_" + "1" * 20, "key_" + "x" * 20, "key_1", ""]
    } == {math.inf}


def test_state_merging_does_not_merge_incompatible_branches():
    automaton = infer_automaton(
        [
            generate_fake_secret(seed, *form)
            for seed in range(200)
            for form in [("n-", 20, digits), ("u-", 20, "AB")]
        ]
    )
    costs = [
        automaton.cost(prefix + body * 10)
        for prefix in ("n-", "u-")
        for body in ("12", "AB")
    ]
    assert [cost < math.inf for cost in costs] == [True, False, False, True]


def test_rule_spans_use_code_point_offsets_and_drop_short_matches(spark, scanner):
    texts = [
        f'🙂é TOKEN" = "{"ab12" * 6}" {"f" * 23} AKIA{"A" * 15} xAKIAKIA{"7" * 13}',
        "secret=token=abcdef passwd:12345 toKen=abcdef to\N{KELVIN SIGN}en=abcdef token\t=abcdef secret=token =abcdef",
        f"{generate_text(0, 300_000)} ApiKey:{'9' * 30}",
        "",
        None,
    ]
    rule_spans = [
        [span[:3] for span in spans if span[0] != "format"]
        for spans in scan_texts(spark, scanner, *texts)
    ]
    assert rule_spans == [reference_spans(text) for text in texts]
    assert rule_spans[0][:2] == [("assign", 13, 37), ("hex", 13, 37)]


@pytest.mark.parametrize(
    ("form", "label"),
    [
        (("acme_",), "assign"),
        (("ghp_", 36), "github_token"),
        (("ASIA", 16, ascii_uppercase + digits), "aws_key_id"),
    ],
)
def test_detects_unseen_credentials_of_a_learned_format_without_a_keyword(
    spark, scanner, form, label
):
    keys = [generate_fake_secret(seed, *form) for seed in range(1000, 1050)]
    spans_per_text = scan_texts(
        spark,
        scanner,
        *[f"see {key}." for key in keys],
        *[f"a/b={key}" for key in keys],
    )
    assert [[span[:4] for span in spans] for spans in spans_per_text] == [
        [("format", 4, 4 + len(key), label)] for key in keys * 2
    ]


def test_format_inference_handles_any_length_and_is_robust_to_an_outlier(spark):
    forms = {
        "pin": ("pin_", 8, digits),
        "key": ("acme_", 24),
        "session": ("session_v1_", 1200, digits + "ABCDEF"),
    }
    examples = [
        (label, generate_fake_secret(seed, *form))
        for label, form in forms.items()
        for seed in range(200)
    ]
    examples_df = create_df(
        spark,
        "label string, value string",
        [*examples, ("key", generate_fake_secret(0, "", 50_000))],
    )
    keys = {label: generate_fake_secret(1000, *form) for label, form in forms.items()}
    trained_scanner = train_secret_scanner(
        documents(spark, generate_text(1)), examples_df
    )
    spans_per_text = scan_texts(
        spark,
        trained_scanner,
        *[f"see {key}. {generate_text(2)}" for key in keys.values()],
    )
    assert [
        [span[:4] for span in spans if span[0] == "format"] for spans in spans_per_text
    ] == [[("format", 4, 4 + len(key), label)] for label, key in keys.items()]


def test_long_words_and_random_strings_are_not_flagged(spark, scanner):
    words = [generate_text(seed, 5).replace(" ", "") for seed in range(1000, 1200)]
    random_strings = [
        generate_fake_secret(seed, "", length)
        for seed in range(100)
        for length in (20, 29, 40)
    ]
    assert scan_texts(
        spark,
        scanner,
        " ".join(
            [
                *words,
                *random_strings,
                "AbstractSingletonProxyFactoryBean usr/local/share/doc",
            ]
        ),
    ) == [[]]


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark, scanner):
    docs_df = documents(
        spark,
        f"é token = 'x{'0a' * 15}x' and {generate_fake_secret(1000, 'acme_')}!",
        "clean",
        "",
        None,
    )
    redacted = [
        text
        for _, text in rows(
            docs_df.select("doc_id", scanner.redact("text").alias("text"))
        )
    ]
    assert redacted == ["é token = '[REDACTED]' and [REDACTED]!", "clean", "", None]


def test_format_inference_skips_nulls_and_labels_with_too_few_distinct_values(spark):
    examples = [
        (label, generate_fake_secret(i % num_distinct, "k_"))
        for label, num_distinct in [("a", 30), ("b", 3), (None, 30)]
        for i in range(30)
    ]
    assert list(
        infer_formats(
            create_df(spark, "label string, value string", [*examples, ("a", None)])
        )
    ) == ["a"]


def test_scanner_trained_on_empty_corpus_detects_well_known_tokens(spark):
    default_scanner = train_secret_scanner(documents(spark))
    assert (
        scan_texts(spark, default_scanner) == []
        and default_scanner.score(generate_fake_secret(1, "npm_", 36))[0] == "npm_token"
    )


def test_report_lists_full_matches_but_filters_assignments_by_value_length(
    spark, tmp_path
):
    cases = [
        (f'🙂 Token = "{"ab12" * 6}"', (1, 0, 1), "assign:2:35,hex:11:35"),
        (
            f"passwd:12345 api_key=AKIA{'7' * 16}",
            (1, 1, 0),
            "assign:13:41,access:21:41",
        ),
        ("secret=token=abcdef", (1, 0, 0), "assign:0:19"),
        (None, (0, 0, 0), ""),
    ]
    records = [
        {"doc_id": doc_id, "text": text} for doc_id, (text, *_) in enumerate(cases)
    ]
    create_df(spark, SCHEMAS["documents"], records).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    for row, (_, counts, expected_spans) in zip(
        rows(secret_spans(spark, str(tmp_path))), cases, strict=True
    ):
        assert row[1:5] == (
            *counts,
            hashlib.sha256(expected_spans.encode()).hexdigest(),
        )
        assert (
            ",".join(
                span for span in row[5].split(",") if not span.startswith("format")
            )
            == expected_spans
        )


def test_report_on_sample_corpus_matches_reference_rules(spark, sample_dir):
    texts = dict(
        rows(read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text")
    )
    report = rows(secret_spans(spark, sample_dir))
    assert len(report) == len(texts) and any(row[1] for row in report)
    for doc_id, *counts, digest, spans, _ in report:
        expected_spans = reference_spans(texts[doc_id], whole=True)
        serialized_spans = [
            f"{kind}:{start}:{end}" for kind, start, end in expected_spans
        ]
        assert counts == [
            sum(span[0] == kind for span in expected_spans)
            for kind, *_ in REFERENCE_RULES
        ]
        assert digest == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        assert [
            span for span in spans.split(",") if span and not span.startswith("format")
        ] == serialized_spans
