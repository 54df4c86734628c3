"""Credential detection in text, using fixed regex rules and formats inferred from labelled credentials.

The rules match explicit patterns such as ``token = "..."``. Their hits, plus any other labelled credentials, are
used to train probabilistic automata for each label. Every token in the corpus is then scored by its log-likelihood
ratio under a format versus the corpus's prose or random characters, which detects credentials without context.
"""

import json
import math
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial
from string import ascii_letters, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from shelfspark.execution import stored
from shelfspark.llm.automata import Automaton, infer_automaton
from shelfspark.llm.columns import apply_elementwise, sanitize_utf8
from shelfspark.llm.credential_specimens import generate_synthetic_credentials
from shelfspark.operators.ordering import top_n_per_group


class SecretRule(NamedTuple):
    """A regex pattern, the capture group that holds the secret, and that group's minimum length."""

    kind: str
    pattern: str
    group: int
    min_chars: int


class SecretSpan(NamedTuple):
    """A secret's zero-based code point offsets, end exclusive. Only learnt formats have a label and a score.

    ``match_start`` is the offset of the full match: the keyword for an assignment, otherwise ``start``.
    """

    kind: str
    start: int
    end: int
    label: str | None
    score: float | None
    match_start: int


RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    SecretRule("hex", r"[0-9a-f]{24,}", 0, 24),
)
LEARNT_FORMAT_KIND = "format"
PLACEHOLDER = "[REDACTED]"

EXAMPLES_PER_LABEL = 1000
MIN_EXAMPLES = 20
MAX_LABELS = 1000
# Values below, within and above this range are also modelled separately, so a few outliers can't distort a format.
TYPICAL_LENGTH_RANGE = (16, 256)
# Log-likelihood ratio in bits: a token must be about 4,000 times as likely under a format as under either baseline.
MIN_SCORE = 12.0

_ALPHABET = ascii_letters + digits + "+/_.=-"
# Maps each byte to its 1-based index in the alphabet. All other bytes map to 0, the token boundary.
_SYMBOL_TABLE = bytes(_ALPHABET.find(chr(code)) + 1 for code in range(256))
_SYMBOL_COUNT = len(_ALPHABET) + 1
_RANDOM_LETTER_BITS = math.log2(26)
_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, label: string, score: double, match_start: int>>"


def _iter_matches(texts: pa.Array, pattern: str) -> Iterator[tuple[int, re.Match]]:
    """Yield each row's leftmost non-overlapping matches, prefiltering rows with Arrow's faster regex engine."""
    compiled = re.compile(pattern, re.ASCII)
    for row in pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist():
        for match in compiled.finditer(texts[row].as_py()):
            yield row, match


def _iter_rule_hits(texts: pa.Array) -> Iterator[tuple[int, SecretSpan, str]]:
    for rule in RULES:
        for row, match in _iter_matches(texts, rule.pattern):
            if len(match[rule.group]) >= rule.min_chars:
                yield row, SecretSpan(
                    rule.kind, *match.span(rule.group), None, None, match.start()
                ), match[rule.group]


def _iter_candidate_tokens(
    texts: pa.Array, min_length: int
) -> Iterator[tuple[int, int, str]]:
    """Yield row, start and value of tokens of at least ``min_length``, and of subtokens, as a key may be in a URL."""
    subtoken_pattern = re.compile(rf"[A-Za-z0-9_-]{{{min_length},}}")
    # Arrow's regex engine caps repetition counts at 1,000; the few shorter tokens this admits match no format.
    for row, match in _iter_matches(
        texts, rf"[A-Za-z0-9+/_.=-]{{{min(min_length, 1000)},}}"
    ):
        token = match[0].rstrip(".")
        yield row, match.start(), token
        for subtoken in subtoken_pattern.finditer(token):
            if subtoken[0] != token:
                yield row, match.start() + subtoken.start(), subtoken[0]


def _bigram_ids(text: bytes) -> np.ndarray:
    """Return the id of each symbol bigram, padding the text with a boundary symbol at both ends."""
    symbols = np.frombuffer(b"\0%b\0" % text.translate(_SYMBOL_TABLE), np.uint8)
    return symbols[:-1] * np.uint16(_SYMBOL_COUNT) + symbols[1:]


def _prose_cost(prose_bits: np.ndarray, token: str) -> float:
    return float(prose_bits[_bigram_ids(token.encode())].sum())


def _redact_spans(text: str, spans: Sequence[SecretSpan], placeholder: str) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], placeholder]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


@dataclass(frozen=True)
class SecretScanner:
    """A scanner holding the learnt formats by label and the cost in bits of each bigram in ordinary text."""

    formats: Mapping[str, Sequence[Automaton]]
    prose_bits: np.ndarray
    min_score: float = MIN_SCORE

    def score(self, token: str) -> tuple[str | None, float]:
        """Return a token's most likely format label and the bits saved over the prose or random-character baseline."""
        costs = (
            (automaton.cost(token), label)
            for label, automata in self.formats.items()
            for automaton in automata
        )
        cost, label = min(costs, default=(math.inf, None))
        if cost == math.inf:
            return None, -math.inf
        return (
            label,
            min(
                _prose_cost(self.prose_bits, token),
                len(token) * math.log2(len(_ALPHABET)),
            )
            - cost,
        )

    def _scan(self, texts: pa.Array) -> list[list[SecretSpan]]:
        spans_by_row: list[list[SecretSpan]] = [[] for _ in range(len(texts))]
        for row, span, _ in _iter_rule_hits(texts):
            spans_by_row[row].append(span)
        min_lengths = [
            automaton.shortest
            for automata in self.formats.values()
            for automaton in automata
        ]
        for row, start, token in (
            _iter_candidate_tokens(texts, min(min_lengths)) if min_lengths else ()
        ):
            label, score = self.score(token)
            if score >= self.min_score:
                spans_by_row[row].append(
                    SecretSpan(
                        LEARNT_FORMAT_KIND,
                        start,
                        start + len(token),
                        label,
                        score,
                        start,
                    )
                )
        return [sorted(spans, key=lambda span: span.start) for spans in spans_by_row]

    def spans(self, text: Column | str) -> Column:
        """Return an array of every ``SecretSpan`` in a text, sorted by start, then ``RULES`` order, learnt formats last.

        Spans of different kinds may overlap. Null or empty text produces an empty array.
        """
        arrow_type = to_arrow_type(DataType.fromDDL(_SPANS_TYPE))

        @F.arrow_udf(_SPANS_TYPE)
        def secret_spans(texts: pa.Array) -> pa.Array:
            return pa.array(self._scan(texts), arrow_type)

        return secret_spans(sanitize_utf8(text))

    def redact(self, text: Column | str, placeholder: str = PLACEHOLDER) -> Column:
        """Replace each group of overlapping spans with a single ``placeholder``. Nulls are preserved."""

        @F.arrow_udf("string")
        def redact_texts(texts: pa.Array) -> pa.Array:
            scanned = zip(texts, self._scan(texts))
            redacted = [
                _redact_spans(value.as_py(), spans, placeholder) if spans else None
                for value, spans in scanned
            ]
            return pa.array(redacted, pa.string())

        return F.coalesce(redact_texts(sanitize_utf8(text)), text)


def _collect_training_stats(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a row per distinct rule hit in each batch, then one row with the partition's bigram counts."""
    schema = pa.schema(
        {
            "label": pa.string(),
            "value": pa.string(),
            "pair_counts": pa.list_(pa.int64()),
        }
    )
    counts = np.zeros(_SYMBOL_COUNT**2, np.int64)
    for batch in batches:
        hits = dict.fromkeys(
            (span.kind, value.rstrip("."))
            for _, span, value in _iter_rule_hits(batch["text"])
        )
        yield pa.RecordBatch.from_pylist(
            [{"label": label, "value": value} for label, value in hits], schema
        )
        for text in batch["text"]:
            counts += np.bincount(
                _bigram_ids(text.as_buffer().to_pybytes()), minlength=len(counts)
            )
    yield pa.RecordBatch.from_pylist([{"pair_counts": counts}], schema)


def _infer_format(examples: pa.Table) -> pa.Table:
    def fit_automaton(group: pa.Table) -> dict:
        length_bounds = {
            "shortest": pc.min(group["shortest"]).as_py(),
            "longest": pc.max(group["longest"]).as_py(),
        }
        return asdict(
            replace(infer_automaton(group["value"].to_pylist()), **length_bounds)
        )

    bands = [
        examples.filter(pc.equal(examples["band"], band))
        for band in sorted(set(examples["band"].to_pylist()))
    ]
    groups = [*bands, examples] if len(bands) > 1 else bands
    automata = [fit_automaton(group) for group in groups if len(group) >= MIN_EXAMPLES]
    result = pa.table(
        {"label": examples["label"][:1], "automata": [json.dumps(automata)]}
    )
    return result if automata else result[:0]


def infer_formats(
    credentials: DataFrame, examples_per_label: int = EXAMPLES_PER_LABEL
) -> dict[str, list[Automaton]]:
    """Infer the automata for each ``label``, in its own task, from its distinct ``value``s of any length.

    One automaton covers all values, and one covers each length band: below, within and above
    ``TYPICAL_LENGTH_RANGE``. Each band contributes at most ``examples_per_label`` examples, plus the length range
    of all its values. Null and empty values are ignored. An automaton requires at least ``MIN_EXAMPLES`` values.
    Raises ``ValueError`` if more than ``MAX_LABELS`` labels are learnt.
    """
    length = F.length("value")
    band = (
        F.when(length < TYPICAL_LENGTH_RANGE[0], 0)
        .when(length <= TYPICAL_LENGTH_RANGE[1], 1)
        .otherwise(2)
        .alias("band")
    )
    distinct_values = stored(
        credentials.select("label", "value", band)
        .where(F.isnotnull("label") & (length > 0))
        .distinct()
    )
    length_bounds = distinct_values.groupBy("label", "band").agg(
        F.min(length).alias("shortest"), F.max(length).alias("longest")
    )
    sample = top_n_per_group(
        distinct_values,
        ["label", "band"],
        [F.xxhash64("value"), "value"],
        examples_per_label,
    )
    by_label = sample.join(length_bounds, ["label", "band"]).groupBy("label")
    formats = by_label.applyInArrow(_infer_format, "label string, automata string")
    rows = formats.orderBy("label").limit(MAX_LABELS + 1).collect()
    if len(rows) > MAX_LABELS:
        raise ValueError(f"the credentials have more than {MAX_LABELS} labels")
    return {
        label: [Automaton(**fields) for fields in json.loads(automata)]
        for label, automata in rows
    }


def train_secret_scanner(
    docs: DataFrame,
    credentials: DataFrame | None = None,
    text_col: str = "text",
    examples_per_label: int = EXAMPLES_PER_LABEL,
    min_score: float = MIN_SCORE,
) -> SecretScanner:
    """Train a bigram model of the prose in ``docs`` and infer the formats of their rule hits, in a single pass.

    Hits that are more likely as prose than as random letters, such as ``token = default_token_value``, are excluded
    from format inference. ``credentials`` supplies extra ``label, value`` examples and defaults to synthetic samples
    of well-known token formats. With an empty corpus, the scanner learns only from those examples.
    """
    if credentials is None:
        credentials = generate_synthetic_credentials(docs.sparkSession)
    texts = docs.select(sanitize_utf8(text_col).alias("text"))
    training_stats = stored(
        texts.mapInArrow(
            _collect_training_stats,
            "label string, value string, pair_counts array<bigint>",
        )
    )
    bigram_counts = training_stats.select(
        F.posexplode("pair_counts").alias("pair", "times")
    )
    counts = np.ones((_SYMBOL_COUNT, _SYMBOL_COUNT))
    # Skip bigram 0: two consecutive boundary symbols are never part of a token.
    for bigram_id, count in (
        bigram_counts.where("pair > 0").groupBy("pair").sum("times").collect()
    ):
        counts.flat[bigram_id] += count
    prose_bits = np.log2(counts.sum(axis=1, keepdims=True) / counts).ravel()

    hits = training_stats.select("label", "value").dropna().distinct()
    surprisal = apply_elementwise(
        partial(_prose_cost, prose_bits), F.col("value"), "double"
    )
    examples = hits.where(surprisal >= F.length("value") * _RANDOM_LETTER_BITS).union(
        credentials.select(hits.columns)
    )
    return SecretScanner(
        infer_formats(examples, examples_per_label), prose_bits, min_score
    )
