"""Detect the licence of each file in a collection of repositories, entirely in Spark SQL.

Licence files, and headers and notices anywhere in other files, are matched against templates by cosine similarity
of sparse TF-IDF vectors. A file that declares no licence inherits it from the nearest ancestor directory with a
licence file. File contents are scanned once; only candidate licence passages and paths are shuffled.
"""

from collections import defaultdict
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.execution import broadcast_if_small, join_skewed_lookup, stored
from shelfspark.llm.columns import with_column_no_inline, let
from shelfspark.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    build_standard_templates,
)

MIN_SIMILARITY = 0.6
UNRECOGNISED_LICENSE = "NOASSERTION"

# Paragraphs containing any of these are also concatenated and matched together, since a licence may span several.
LEGAL_KEYWORDS = (
    *(
        "licen",
        "permission",
        "public domain",
        "redistribut",
        "released under",
        "rights reserved",
        "warrant",
    ),
    *("apache 2", "cc by", "cc0", "gpl"),
)

# Similarities are rounded to six decimal places.
_ROUNDING_TOLERANCE = 1e-6
# Upper bound on (1 + ln n)^2 / n.
_MAX_SQUARED_TF_PER_OCCURRENCE = 1.48
_LICENSE_FILE_SUFFIX = r"-[^/]*|_[^/.]*|\.(txt|md|rst|html|lesser|lib|mit|bsd|apache)"
_LICENSE_FILE_PATTERN = (
    rf"(?i)(^|/)(\w+-)?((un)?licen[cs]e|copying)({_LICENSE_FILE_SUFFIX})?$"
)
# A line containing only whitespace and comment markers.
_PARAGRAPH_BREAK = r"\n[ \t\r#*/;%!<>=-]*+\n"
_SENTENCE_BREAK = r"\n|(?<=[.!?]) (?![0-9])"


def _has_legal_keyword(passage: Column) -> Column:
    return reduce(or_, [passage.contains(keyword) for keyword in LEGAL_KEYWORDS])


def _contains_any(terms: Column, search_terms: list[str]) -> Column:
    return F.exists(terms, lambda term: term.isin(search_terms))


def _extract_terms(lower_text: Column) -> Column:
    """Tokenize lowercased text into words and version numbers, and return the unigrams and bigrams."""
    normalized = F.regexp_replace(
        F.replace(lower_text, F.lit("licence"), F.lit("license")), r"\.0\b", ""
    )
    words = F.regexp_extract_all(normalized, F.lit(r"\p{L}+|[0-9]+(?:\.[0-9]+)?"), 0)

    def append_bigrams(unigrams: Column) -> Column:
        bigrams = F.transform(
            unigrams, lambda word, i: F.concat(word, F.lit(" "), F.get(unigrams, i + 1))
        )
        return F.concat(unigrams, F.filter(bigrams, F.isnotnull))

    return let(words, append_bigrams)


def _collect_template_terms(index: DataFrame, min_similarity: float) -> list[list[str]]:
    """Return the prefix-filter terms, the full vocabulary, and the terms of single-word templates.

    A passage needs at least one prefix term to reach ``min_similarity``, because cosine similarity is bounded by
    the norm of the template's unit vector over the shared terms. For each template, terms are skipped (unigrams
    first) while their combined norm stays below the threshold, and the rest become prefix terms.
    """
    vectors = defaultdict(list)
    prefix_terms = set()
    vocabulary = set()
    for term, spdx_id, template, weight in index.select(
        "term", F.inline("postings")
    ).collect():
        vectors[spdx_id, template].append((" " in term, weight, term))
        vocabulary.add(term)
    for vector in vectors.values():
        skipped_sq_norm = 0.0
        for _, weight, term in sorted(vector):
            if (
                skipped_sq_norm + weight**2
            ) ** 0.5 < min_similarity - _ROUNDING_TOLERANCE:
                skipped_sq_norm += weight**2
            else:
                prefix_terms.add(term)
    single_word_templates = {
        term for vector in vectors.values() if len(vector) == 1 for *_, term in vector
    }
    return [
        sorted(terms) for terms in (prefix_terms, vocabulary, single_word_templates)
    ]


def _extract_candidate_passages(
    text: Column, is_license_file: Column, index: DataFrame, min_similarity: float
) -> Column:
    """Return the passages that could match a template, or null if there are none.

    Considers each sentence, each paragraph, the concatenated legal paragraphs, and the full text of a licence file.
    """
    prefix_terms, vocabulary, single_word_templates = _collect_template_terms(
        index, min_similarity
    )

    def passes_prefilter(terms: Column, has_license_context: Column) -> Column:
        def check_known_terms(known_terms: Column) -> Column:
            # Unknown terms have the maximum IDF, which bounds the fraction of the norm that comes from known terms.
            max_known_sq_norm = F.size(known_terms) * _MAX_SQUARED_TF_PER_OCCURRENCE
            num_unknown = F.size(F.array_except(terms, known_terms))
            can_reach_threshold = max_known_sq_norm >= max(
                min_similarity - _ROUNDING_TOLERANCE, 0
            ) ** 2 * (max_known_sq_norm + num_unknown)
            # A single word from a longer template, such as the German "mit", is not evidence of a licence by itself.
            has_evidence = (
                (F.size(F.array_distinct(known_terms)) > 1)
                | _contains_any(known_terms, single_word_templates)
                | has_license_context
            )
            return (
                _contains_any(known_terms, prefix_terms)
                & can_reach_threshold
                & has_evidence
            )

        return let(
            F.filter(terms, lambda term: term.isin(vocabulary)), check_known_terms
        )

    def extract_from_text(lower_text: Column) -> Column:
        def is_candidate(passage: Column) -> Column:
            has_license_context = (
                is_license_file & (passage == lower_text)
            ) | _has_legal_keyword(passage)
            return let(
                _extract_terms(passage),
                lambda terms: passes_prefilter(terms, has_license_context),
            )

        def extract_from_paragraphs(paragraphs: Column) -> Column:
            sentences = F.flatten(
                F.transform(
                    paragraphs, lambda paragraph: F.split(paragraph, _SENTENCE_BREAK)
                )
            )
            legal_text = F.array_join(F.filter(paragraphs, _has_legal_keyword), "\n")
            combined_passages = F.array(
                legal_text, F.when(is_license_file, lower_text).otherwise(legal_text)
            )
            candidates = F.filter(
                F.array_distinct(F.concat(sentences, paragraphs, combined_passages)),
                is_candidate,
            )
            return let(
                candidates, lambda passages: F.when(F.size(passages) > 0, passages)
            )

        return let(F.split(lower_text, _PARAGRAPH_BREAK), extract_from_paragraphs)

    return let(F.lower(text), extract_from_text)


def _compute_term_frequencies(texts: DataFrame, *keys: str) -> DataFrame:
    """Return ``keys, term, frequency`` with the log-scaled term frequencies of the ``text`` column."""
    terms = texts.select(
        *keys, F.explode(_extract_terms(F.lower("text"))).alias("term")
    )
    return terms.groupBy(*keys, "term").agg(
        (1 + F.log(F.count("*"))).alias("frequency")
    )


def _build_inverted_index(templates: DataFrame) -> tuple[DataFrame, Column]:
    """Return the inverted index ``term, idf, postings`` and the IDF to use for unknown terms.

    Postings hold the term's weight in each template's unit vector. IDF is computed over licences, so a file's
    result doesn't depend on the other files.
    """
    unique_templates = templates.select("license", "text").dropna().distinct()
    terms = stored(
        _compute_term_frequencies(
            unique_templates.withColumn("template", F.xxhash64("text")),
            "license",
            "template",
        )
    )
    num_licenses = terms.select("license").distinct().count()

    def idf(licenses_with_term: Column) -> Column:
        return F.log((num_licenses + 1) / licenses_with_term)

    term_idfs = terms.groupBy("term").agg(idf(F.count_distinct("license")).alias("idf"))
    weight = F.col("frequency") * F.col("idf")
    norm = F.sqrt(
        F.sum(weight * weight).over(Window.partitionBy("license", "template"))
    )
    postings = terms.join(term_idfs, "term").withColumn("weight", weight / norm)
    index = postings.groupBy("term", "idf").agg(
        F.collect_list(F.struct("license", "template", "weight")).alias("postings")
    )
    return broadcast_if_small(index), idf(F.lit(1))


def _find_best_matches(
    notices: DataFrame, index: DataFrame, unknown_idf: Column, min_similarity: float
) -> DataFrame:
    """Return ``notice, license, similarity, licenses`` for each ``notice, passages`` row that matches a template."""
    passages = notices.select(
        "notice", F.posexplode("passages").alias("passage", "text")
    )
    weight = F.col("frequency") * F.coalesce("idf", unknown_idf)
    # The list of known terms is bounded by the template vocabulary, however long the passage is.
    known_term = F.when(
        F.isnotnull("idf"), F.struct(F.col("term"), weight.alias("own_weight"))
    )
    vectors = (
        _compute_term_frequencies(passages, "notice", "passage")
        .join(index.drop("postings"), "term", "left")
        .groupBy("notice", "passage")
        .agg(
            F.sqrt(F.sum(weight * weight)).alias("length"),
            F.sqrt(F.sum(F.pow(F.col("frequency") * F.col("idf"), 2))).alias(
                "known_length"
            ),
            F.collect_list(known_term).alias("terms"),
        )
    )
    # Cosine similarity is bounded by the ratio of the norm over known terms to the full norm.
    candidates = vectors.filter(
        F.round(F.col("known_length") / F.col("length"), 6) >= min_similarity
    )
    similarities = (
        candidates.select("notice", "passage", "length", F.inline("terms"))
        .join(index, "term")
        .select(
            "notice",
            "passage",
            F.expr("own_weight / length AS share"),
            F.inline("postings"),
        )
        .groupBy("notice", "passage", "license", "template")
        .agg(F.expr("round(sum(share * weight), 6) AS similarity"))
        .filter(F.col("similarity") >= min_similarity)
    )
    best_match = F.min_by(F.struct("license", "similarity"), _precedence_key()).alias(
        "best"
    )
    per_passage = similarities.groupBy("notice", "passage").agg(
        best_match, F.sort_array(F.collect_set("license")).alias("fits")
    )
    per_notice = (
        per_passage.select("notice", "best.*", "fits")
        .groupBy("notice")
        .agg(best_match, F.collect_set(F.struct("license", "fits")).alias("findings"))
    )
    # Related licences share sentences, so a passage that also matches the best licence is attributed to it.
    other_findings = F.filter(
        "findings",
        lambda finding: ~F.array_contains(finding["fits"], F.col("best.license")),
    )
    licenses = F.array_union(
        F.array("best.license"),
        F.array_remove(other_findings["license"], ALL_RIGHTS_RESERVED),
    )
    return per_notice.select(
        "notice", "best.*", F.sort_array(licenses).alias("licenses")
    )


def _precedence_key(*tiebreakers: str) -> Column:
    """Return a sort key: licence grants first (they override "all rights reserved"), then best match, then name."""
    priority = (
        F.when(F.col("license") == ALL_RIGHTS_RESERVED, 1)
        .when(F.col("license") == UNRECOGNISED_LICENSE, 2)
        .otherwise(0)
    )
    return F.struct(priority, -F.col("similarity"), "license", *tiebreakers)


def _resolve_inherited_licenses(
    files: DataFrame, license_files: DataFrame
) -> DataFrame:
    """Return ``directory, inherited`` for each directory in ``files`` with a licence file in it or in an ancestor."""
    primary_license = F.min_by(
        F.struct("license", "similarity", "path"), _precedence_key("path")
    )
    all_licenses = F.sort_array(F.array_distinct(F.flatten(F.collect_set("licenses"))))
    directory_licenses = license_files.groupBy(
        F.col("directory").alias("ancestor")
    ).agg(primary_license.withField("licenses", all_licenses).alias("inherited"))
    ancestors_sql = """explode(transform(
        sequence(0, size(directory.steps)),
        depth -> struct(directory.repo AS repo, slice(directory.steps, 1, depth) AS steps)))"""
    ancestors = (
        files.select("directory")
        .distinct()
        .withColumn("ancestor", F.expr(ancestors_sql))
    )
    return (
        join_skewed_lookup(ancestors, directory_licenses, "ancestor")
        .groupBy("directory")
        .agg(F.max_by("inherited", F.size("ancestor.steps")).alias("inherited"))
    )


def scan_licenses(
    files: DataFrame,
    templates: DataFrame | None = None,
    min_similarity: float = MIN_SIMILARITY,
    id_col: str = "doc_id",
) -> DataFrame:
    """Detect the licence that applies to each file.

    ``files`` has ``id_col`` and ``repo, path, text``, and ``templates`` has ``license, text``. The result has
    ``id_col`` and ``repo, path, license, origin, similarity, stated_in, all_licenses``.

    ``origin`` is ``own`` or ``inherited``, and ``stated_in`` is the path of the file whose text matched. If no
    licence applies, ``origin`` is ``none`` and the licence columns are null. A licence file that is empty or
    matches no template yields ``NOASSERTION``, which overrides licences in ancestor directories.

    If a file or directory has several licences, a grant takes precedence over "all rights reserved", then the
    highest similarity, then the first name in sort order. ``all_licenses`` lists them all, sorted and
    comma-separated, so that a bundled copyleft licence isn't hidden by a closer match. A null ``repo`` is treated
    as a separate repository, a null path is placed in the root directory, and duplicate rows are preserved.
    """
    if templates is None:
        templates = build_standard_templates(files.sparkSession)
    index, unknown_idf = _build_inverted_index(templates)
    path = F.coalesce("path", F.lit(""))
    dir_segments = F.filter(
        F.regexp_extract_all(path, F.lit(r"(?<![^/])([^/]++)/")),
        lambda segment: segment != ".",
    )
    annotated_files = files.select(
        F.col(id_col).alias("id"),
        "path",
        "text",
        F.struct("repo", dir_segments.alias("steps")).alias("directory"),
        path.rlike(_LICENSE_FILE_PATTERN).alias("is_license_file"),
    )
    scanned_files = stored(
        with_column_no_inline(
            annotated_files,
            "passages",
            _extract_candidate_passages(
                F.col("text"), F.col("is_license_file"), index, min_similarity
            ),
        )
        .withColumn("notice", F.unhex(F.sha2(F.to_json("passages"), 256)))
        .drop("text")
    )
    # Many files share the same header, so deduplicate the notices and score each one once.
    has_notice = F.isnotnull("notice")
    notices = (
        scanned_files.filter(has_notice)
        .select("notice", "passages")
        .dropDuplicates(["notice"])
    )
    may_declare_license = has_notice | F.col("is_license_file")
    matches = _find_best_matches(notices, index, unknown_idf, min_similarity)
    scored_files = stored(
        join_skewed_lookup(
            scanned_files.filter(may_declare_license), matches, "notice", "left"
        )
        .withColumn(
            "license",
            F.coalesce(
                "license", F.when(F.col("is_license_file"), UNRECOGNISED_LICENSE)
            ),
        )
        .withColumn("licenses", F.coalesce("licenses", F.array("license")))
        .drop("passages")
    )
    all_files = scored_files.unionByName(
        scanned_files.filter(~may_declare_license).drop("passages"),
        allowMissingColumns=True,
    )
    has_own_license = F.isnotnull("license")
    effective_license = F.when(
        has_own_license, F.struct("license", "similarity", "path", "licenses")
    ).otherwise(F.col("inherited"))
    return join_skewed_lookup(
        all_files,
        _resolve_inherited_licenses(
            scanned_files, scored_files.filter("is_license_file")
        ),
        "directory",
        "left",
    ).select(
        F.col("id").alias(id_col),
        "directory.repo",
        "path",
        effective_license["license"].alias("license"),
        F.when(has_own_license, "own")
        .when(F.isnotnull("inherited"), "inherited")
        .otherwise("none")
        .alias("origin"),
        effective_license["similarity"].alias("similarity"),
        effective_license["path"].alias("stated_in"),
        F.array_join(effective_license["licenses"], ",").alias("all_licenses"),
    )
