"""Hierarchical language identification: predict the language family, then the language within that family.

Both stages use majority voting over one-vs-one linear support vector machines (SVMs) on hashed byte n-grams. The
SVM for two related languages is trained on those two only, so its weights focus on the features that separate them.
"""

import math
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.literals import collection_literal
from shelfspark.llm.columns import (
    with_column_no_inline,
    apply_elementwise,
    sanitize_utf8,
    unique_column_name,
)
from shelfspark.operators.ordering import top_n_per_group

UNDETERMINED = "und"
EXAMPLES_PER_CLASS = 2000
MIN_SCORE = 0.4
# Each SVM takes 64 KB, so this limits the size of the model shipped to every task.
MAX_MACHINES = 1000

# ISO 639-1 codes by language family.
FAMILIES = {
    "austronesian": ("id", "jv", "ms", "su", "tl"),
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "dravidian": ("kn", "ml", "ta", "te"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indo_aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "iranian": ("fa", "ku", "ps", "tg"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "semitic": ("am", "ar", "he", "mt"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
    "uralic": ("et", "fi", "hu"),
}

_FEATURE_BITS = 14
_LONGEST_NGRAM = 4
_PENALTY = 4.0
_TOLERANCE = 0.01
_MAX_EPOCHS = 50
# Translation table that maps every non-letter ASCII character to a space.
_LETTERS_ONLY = bytes(
    code if code >= 128 or chr(code).isalpha() else 32 for code in range(256)
)


def _extract_ngram_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of a sparse unit vector of square-rooted relative n-gram frequencies."""
    words = text.lower().encode().translate(_LETTERS_ONLY).split()
    byte_values = np.frombuffer(b" %b " % b" ".join(words), np.uint8)
    counts = np.zeros(1 << _FEATURE_BITS, np.int64)
    ngrams = byte_values.astype(np.uint32)
    for length in range(1, _LONGEST_NGRAM + 1):
        counts += np.bincount(
            ngrams * np.uint32(0x9E3779B1) >> (32 - _FEATURE_BITS),
            minlength=len(counts),
        )
        ngrams = ngrams[:-1] << 8 | byte_values[length:]
    indices = np.flatnonzero(counts > 0)
    nonzero_counts = counts[indices]
    return indices.astype(np.int16), np.sqrt(
        nonzero_counts / nonzero_counts.sum(), dtype=np.float32
    )


def _train_svm(examples: pa.Table) -> pa.Table:
    """Fit one linear SVM with squared hinge loss using dual coordinate descent (Hsieh et al., 2008)."""
    labels = examples["sign"].to_pylist()
    vectors = [
        (row["positions"].values.to_numpy(), row["values"].values.to_numpy())
        for row in examples["features"]
    ]
    weights = np.zeros(1 << _FEATURE_BITS)
    duals = np.zeros(len(vectors))
    ridge = 1 / (2 * _PENALTY)
    sorted_rows = pc.sort_indices(
        examples, [("lang", "ascending"), ("position", "ascending")]
    ).to_numpy()
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        prev_duals = duals.copy()
        for i in rng.permutation(sorted_rows):
            (indices, values), label = vectors[i], labels[i]
            gradient = label * (weights.take(indices) @ values) - 1 + ridge * duals[i]
            if step := max(-duals[i], -gradient / (1 + ridge)):
                duals[i] += step
                weights[indices] += label * step * values
        if np.abs(duals - prev_duals).max() < _TOLERANCE:
            break
    return pa.table(
        {
            "machine": examples["machine"][:1],
            "weights": [weights.astype("<f4").tobytes()],
        }
    )


@dataclass(frozen=True)
class OneVsOneClassifier:
    """Multiclass classifier with one ``weights`` column per class pair. A positive margin favours the first class."""

    classes: Sequence[str]
    weights: np.ndarray

    def vote(self, indices: np.ndarray, values: np.ndarray) -> tuple[str, float]:
        """Return the class with the most votes and its lowest pairwise probability.

        Ties are broken by that probability, then by name.
        """
        votes = dict.fromkeys(self.classes, 0)
        min_margins = dict.fromkeys(self.classes, 1.0)
        margins = values @ self.weights.take(indices, axis=0)
        for (first, second), margin in zip(
            combinations(self.classes, 2), margins.tolist()
        ):
            votes[first if margin >= 0 else second] += 1
            min_margins[first], min_margins[second] = min(
                min_margins[first], margin
            ), min(min_margins[second], -margin)
        best_class = max(
            self.classes, key=lambda name: (votes[name], min_margins[name])
        )
        # Under the squared hinge loss, a margin estimates 2p - 1.
        return best_class, max(0.0, (min_margins[best_class] + 1) / 2)


@dataclass(frozen=True)
class LanguageModel:
    """A language family classifier, plus one language classifier per family."""

    families: OneVsOneClassifier
    languages: Mapping[str, OneVsOneClassifier]

    def _classify(self, text: str) -> tuple[str, str | None, float]:
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, None, 0.0
        features = _extract_ngram_features(text)
        family, family_prob = self.families.vote(*features)
        language, language_prob = self.languages[family].vote(*features)
        return language, family, family_prob * language_prob

    def predict(self, text: Column | str) -> Column:
        """Return a struct of ``lang``, ``family`` and a ``score`` from 0 to 1, based only on the full text.

        Returns ``und`` with score 0 if the text is null or has no letters, or if the model is empty.
        """
        return apply_elementwise(
            self._classify,
            sanitize_utf8(text),
            "struct<lang: string, family: string, score: double>",
        )


def _sample_training_examples(
    labelled: DataFrame, text_counts: Mapping[str, int], max_per_language: int
) -> DataFrame:
    """Hash-sample up to ``max_per_language`` distinct texts per language and return ``lang, position, features``."""
    # The counts are approximate, so oversample by a factor of two. Only the sampled texts are shuffled.
    rates = collection_literal(
        {lang: 2 * max_per_language / count for lang, count in text_counts.items()},
        "map<string, double>",
    )
    uniform_hash = F.shiftrightunsigned(F.xxhash64("text"), 11) / float(1 << 53)
    sampled = labelled.filter(uniform_hash < rates[F.col("lang")]).distinct()
    features = apply_elementwise(
        _extract_ngram_features,
        sanitize_utf8("text"),
        "struct<positions: array<smallint>, values: array<float>>",
    )
    return top_n_per_group(sampled, ["lang"], [uniform_hash], max_per_language).select(
        "lang", "position", features.alias("features")
    )


def train_language_model(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    examples_per_class: int = EXAMPLES_PER_CLASS,
    families: Mapping[str, Sequence[str]] = FAMILIES,
) -> LanguageModel:
    """Train a model on the deduplicated rows that have a language label and text with at least one letter.

    Each SVM is trained in its own task, on at most about ``examples_per_class`` full texts per class. Labels are
    looked up in ``families`` without their region suffix (``pt-BR``), and an unlisted label forms its own family.
    Raises ``ValueError`` if the labels would require more than ``MAX_MACHINES`` SVMs.
    """
    labelled = docs.select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text")
    ).filter(F.isnotnull("lang") & F.col("text").rlike(r"\p{L}"))
    distinct_counts = labelled.groupBy("lang").agg(
        F.approx_count_distinct("text", rsd=0.1)
    )
    text_counts = dict(
        distinct_counts.orderBy("lang").limit(MAX_MACHINES + 2).collect()
    )
    family_by_code = {
        code: family for family, codes in families.items() for code in codes
    }
    langs_by_family: dict[str, list[str]] = {}
    for lang in text_counts:
        langs_by_family.setdefault(
            family_by_code.get(re.split("[-_]", lang.lower())[0], lang), []
        ).append(lang)

    # One class-to-languages mapping per classifier; the family classifier comes first.
    class_maps = [
        langs_by_family,
        *({lang: [lang] for lang in langs} for langs in langs_by_family.values()),
    ]
    class_pairs = [
        pair for class_map in class_maps for pair in combinations(class_map.values(), 2)
    ]
    if len(class_pairs) > MAX_MACHINES:
        raise ValueError(
            f"the labels in {lang_col} need more than {MAX_MACHINES} machines; group them in families"
        )
    svm_assignments: dict[str, list[dict]] = {}
    for svm_id, pair in enumerate(class_pairs):
        for sign, class_langs in zip((1, -1), pair):
            for lang in class_langs:
                quota = math.ceil(examples_per_class / len(class_langs))
                svm_assignments.setdefault(lang, []).append(
                    {"machine": svm_id, "sign": sign, "quota": quota}
                )
    assignment_lookup = collection_literal(
        svm_assignments,
        "map<string, array<struct<machine: int, sign: int, quota: int>>>",
    )
    trained_svms = (
        _sample_training_examples(labelled, text_counts, examples_per_class)
        .select("*", F.inline(assignment_lookup[F.col("lang")]))
        .filter("position <= quota")
        .repartitionById(max(len(class_pairs), 1), "machine")
        .groupBy("machine")
        .applyInArrow(_train_svm, "machine int, weights binary")
    )
    weights = np.zeros((1 << _FEATURE_BITS, len(class_pairs)), np.float32)
    for svm_id, weight_bytes in trained_svms.collect():
        weights[:, svm_id] = np.frombuffer(weight_bytes, "<f4")

    weight_blocks = np.split(
        weights,
        np.cumsum([math.comb(len(class_map), 2) for class_map in class_maps]),
        axis=1,
    )
    family_classifier, *language_classifiers = [
        OneVsOneClassifier(tuple(class_map), np.ascontiguousarray(block))
        for class_map, block in zip(class_maps, weight_blocks)
    ]
    return LanguageModel(
        family_classifier, dict(zip(langs_by_family, language_classifiers))
    )


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = MIN_SCORE,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Keep rows whose predicted language scores at least ``min_score``, and write that language to ``lang_col``.

    Rows whose text is null or has no letters are dropped. An empty model can't score the remaining rows, so they
    are returned unchanged. Duplicate rows get the same prediction, and other columns pass through.
    """
    if not model.languages:
        return docs.filter(F.col(text_col).rlike(r"\p{L}"))
    prediction_col = unique_column_name(docs, "prediction")
    prediction = F.col(prediction_col)
    return (
        with_column_no_inline(docs, prediction_col, model.predict(text_col))
        .filter(
            (prediction["lang"] != UNDETERMINED) & (prediction["score"] >= min_score)
        )
        .withColumn(lang_col, prediction["lang"])
        .drop(prediction_col)
    )
