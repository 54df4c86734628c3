"""Validation and citation analysis for the evidence ledger."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.execution import checkpointed, join_skewed_lookup
from shelfspark.functions.text import empty_to_null, parse_id_list, is_blank
from shelfspark.operators.graph import connected_components
from shelfspark.operators.quality import (
    find_blank_values,
    check_row_counts,
    find_dangling_refs,
    explode_refs,
    find_key_violations,
    flag_known_refs,
)
from shelfspark.sources.ledger import Ledger
from shelfspark.sources.tables import union_all

# Expected row counts of the signed-off ledger.
EXPECTED_COUNTS = {
    "ledger_contradictions": 6,
    "ledger_gaps": 14,
    "ledger_assumptions": 7,
}

# Tables with a unique key constraint. Assumptions are excluded because they may be stated more than once.
KEYED_TABLES = (
    "ledger_sources",
    "ledger_claims",
    "ledger_contradictions",
    "ledger_gaps",
)


def _has_no_citations() -> Column:
    return (F.size(parse_id_list("source_ids")) == 0) & (
        F.size(parse_id_list("assumption_ids")) == 0
    )


def find_unsupported_claims(claims: DataFrame) -> DataFrame:
    """Return the claim rows that cite neither a source nor an assumption."""
    return claims.filter(_has_no_citations())


def select_audited_columns(table: DataFrame) -> DataFrame:
    """Select the columns of a ledger table that ``audit_evidence`` reads."""
    key, *other_cols = table.columns
    return table.select(
        key,
        *[
            name
            for name in other_cols
            if name in ("url", "source_ids", "assumption_ids")
        ],
    )


def audit_evidence(ledger: Ledger, expected_counts: Mapping[str, int]) -> DataFrame:
    """Return ``error_kind, subject, detail`` for every error in the ledger. An empty result means the audit passed."""

    def format_errors(
        df: DataFrame,
        kind: str,
        subject: Column | str | None,
        detail: Column | None = None,
    ) -> DataFrame:
        fields = {"error_kind": kind, "subject": subject, "detail": detail}
        return df.select(
            *[F.lit(value).cast("string").alias(name) for name, value in fields.items()]
        )

    claim_id = empty_to_null("claim_id")
    unknown_ids = F.array_join("unknown_ids", ";")
    key_violations = find_key_violations(
        {name: ledger.tables[name] for name in KEYED_TABLES}
    )
    unknown_sources = find_dangling_refs(
        ledger.claims, "source_ids", ledger.sources, "source_id"
    )
    unknown_assumptions = find_dangling_refs(
        ledger.claims, "assumption_ids", ledger.assumptions, "assumption_id"
    )
    table_errors = [
        format_errors(key_violations, "bad_key", F.col("table_name")),
        format_errors(
            find_blank_values(ledger.sources, "url"), "blank_url", "ledger_sources"
        ),
        format_errors(
            check_row_counts(ledger.tables, expected_counts).filter("NOT passed"),
            "wrong_counts",
            None,
        ),
    ]
    claim_errors = [
        format_errors(
            find_unsupported_claims(ledger.claims), "unsupported_claim", claim_id
        ),
        format_errors(unknown_sources, "unknown_sources", claim_id, unknown_ids),
        format_errors(
            unknown_assumptions, "unknown_assumptions", claim_id, unknown_ids
        ),
    ]
    return union_all([union_all(table_errors).distinct(), *claim_errors])


def _flag_invalid_keys(table: DataFrame) -> DataFrame:
    key = table.columns[0]
    flagged = flag_known_refs(
        table, key, find_key_violations({key: table}), "key_value", "_repeated"
    )
    is_invalid = F.col("_repeated") | empty_to_null(key).isNull()
    return flagged.select(*table.columns, F.when(is_invalid, "bad_key").alias("defect"))


def flag_defects(ledger: Ledger) -> Ledger:
    """Add a ``defect`` column with the first audit check that each row fails, or null.

    Claims that cite a defective source are also flagged, so the unflagged rows pass these checks as a set.
    """

    def add_defect(table: DataFrame, condition: Column, defect: str) -> DataFrame:
        return table.withColumn(
            "defect", F.coalesce("defect", F.when(condition, defect))
        )

    sources = add_defect(
        _flag_invalid_keys(ledger.sources), is_blank("url"), "blank_url"
    )
    claims = add_defect(
        _flag_invalid_keys(ledger.claims), _has_no_citations(), "unsupported_claim"
    )
    for kind, parent in [
        ("source", sources.filter("defect IS NULL")),
        ("assumption", ledger.assumptions),
    ]:
        dangling_refs = find_dangling_refs(
            ledger.claims, f"{kind}_ids", parent, f"{kind}_id"
        )
        flagged = flag_known_refs(
            claims, "claim_id", dangling_refs, "claim_id", "_dangles"
        )
        claims = add_defect(flagged, F.col("_dangles"), f"unknown_{kind}s").drop(
            "_dangles"
        )
    assumptions = ledger.assumptions.withColumn("defect", F.lit(None).cast("string"))
    return Ledger(
        sources,
        claims,
        _flag_invalid_keys(ledger.contradictions),
        _flag_invalid_keys(ledger.gaps),
        assumptions,
    )


def extract_citations(claims: DataFrame, kind: str) -> DataFrame:
    """Return distinct ``claim_id, <kind>_id`` pairs across all rows of each claim. ``kind`` is source or assumption."""
    return explode_refs(
        claims.filter("claim_id IS NOT NULL"), "claim_id", f"{kind}_ids", f"{kind}_id"
    ).distinct()


def claim_references(
    claims: DataFrame, sources: DataFrame, assumptions: DataFrame
) -> DataFrame:
    """Build the citation table: ``claim_id, ref_kind, ref_id`` and a flag for whether the cited id exists."""
    return union_all(
        flag_known_refs(
            extract_citations(claims, kind), f"{kind}_id", parent, f"{kind}_id"
        ).select(
            "claim_id",
            F.lit(kind).alias("ref_kind"),
            F.col(f"{kind}_id").alias("ref_id"),
            "is_known",
        )
        for kind, parent in [("source", sources), ("assumption", assumptions)]
    )


def sources_without_url(sources: DataFrame, claims: DataFrame) -> DataFrame:
    """Return the source rows with a null or blank URL, and the number of claims that cite each."""
    citation_counts = extract_citations(claims, "source").groupBy("source_id").count()
    return join_skewed_lookup(
        find_blank_values(sources, "url"), citation_counts, "source_id", "left"
    ).select(
        "source_id",
        "title",
        F.when(F.isnull("url"), "missing").otherwise("blank").alias("defect"),
        F.zeroifnull("count").alias("citing_claims"),
    )


def contested_claims(claims: DataFrame, contradictions: DataFrame) -> DataFrame:
    """Return the claim-source pairs whose source has open contradictions, and whether the claim cites both sides."""
    both_directions = F.expr(
        "array(struct(source_a, source_b), struct(source_b AS source_a, source_a AS source_b))"
    )
    directed_pairs = (
        contradictions.filter("contradiction_id IS NOT NULL AND status = 'open'")
        .select("contradiction_id", F.inline(both_directions))
        .toDF("contradiction_id", "source_id", "rival_id")
    )
    contradiction_counts = directed_pairs.groupBy("source_id").agg(
        F.count_distinct("contradiction_id").alias("open_contradictions")
    )
    contested = checkpointed(
        join_skewed_lookup(
            extract_citations(claims, "source"), contradiction_counts, "source_id"
        )
    )

    # Join each contradiction from its less cited side to avoid fan-out on heavily cited sources.
    citation_counts = contested.groupBy("source_id").agg(F.count("*").alias("claims"))
    source_pairs = join_skewed_lookup(
        directed_pairs.select("source_id", "rival_id").distinct(),
        citation_counts,
        "source_id",
    )
    source_pairs = join_skewed_lookup(
        source_pairs, citation_counts.toDF("rival_id", "rival_claims"), "rival_id"
    )
    source_pairs = source_pairs.filter(
        "claims < rival_claims OR (claims = rival_claims AND source_id < rival_id)"
    )
    conflicting_citations = (
        contested.join(source_pairs, "source_id")
        .join(
            contested.selectExpr("claim_id", "source_id AS rival_id"),
            ["claim_id", "rival_id"],
            "left_semi",
        )
        .selectExpr(
            "claim_id",
            "explode(array(source_id, rival_id)) AS source_id",
            "true AS cites_both_sides",
        )
        .distinct()
    )
    return contested.join(
        conflicting_citations, ["claim_id", "source_id"], "left"
    ).fillna({"cites_both_sides": False})


def assumption_exposure(
    assumptions: DataFrame, claims: DataFrame, gaps: DataFrame
) -> DataFrame:
    """Return each assumption's data gap state and count the claims that cite it, in total and as their sole support."""
    gap_status = gaps.groupBy(F.col("gap_id").alias("data_gap")).agg(
        F.expr("bool_or(status <=> 'open') AS is_open")
    )
    gap_states = (
        join_skewed_lookup(assumptions, gap_status, "data_gap", "left")
        .groupBy("assumption_id")
        .agg(
            F.when(F.bool_or("is_open"), "open")
            .when(F.count("data_gap") > F.count("is_open"), "unknown_gap")
            .when(F.count("data_gap") > 0, "closed")
            .otherwise("none")
            .alias("gap_state")
        )
    )
    cited_ids = parse_id_list("assumption_ids")
    is_sole_support = (F.size(cited_ids) == 1) & (
        F.size(parse_id_list("source_ids")) == 0
    )
    claim_counts = (
        claims.filter("claim_id IS NOT NULL")
        .select("claim_id", cited_ids.alias("cited"), is_sole_support.alias("sole"))
        .withColumn("assumption_id", F.explode("cited"))
        .groupBy("assumption_id", "claim_id")
        .agg(F.bool_or("sole").alias("sole"))
        .groupBy("assumption_id")
        .agg(
            F.count("*").alias("claims"),
            F.count_if("sole").alias("sole_support_claims"),
        )
    )
    exposure = gap_states.join(claim_counts, "assumption_id", "left").fillna(0)
    return exposure.select(
        "assumption_id", "claims", "sole_support_claims", "gap_state"
    )


def find_conflict_clusters(contradictions: DataFrame, sources: DataFrame) -> DataFrame:
    """Cluster known sources into connected components, using open contradictions as edges."""
    edges = (
        contradictions.filter("status = 'open' AND source_a <> source_b")
        .selectExpr(
            "least(source_a, source_b) AS a", "greatest(source_a, source_b) AS b"
        )
        .distinct()
    )
    known_sources = sources.select("source_id").distinct()
    for endpoint in ["a", "b"]:
        edges = join_skewed_lookup(
            edges, known_sources.toDF(endpoint), endpoint, "left_semi"
        )
    edges = checkpointed(edges.select("a", "b"))

    members = connected_components(edges).toDF("source_id", "cluster_id")
    out_degrees = edges.groupBy(F.col("a").alias("source_id")).count()
    clusters = (
        members.join(out_degrees, "source_id", "left")
        .groupBy("cluster_id")
        .agg(F.count("*").alias("cluster_size"), F.sum("count").alias("cluster_links"))
    )
    return join_skewed_lookup(members, clusters, "cluster_id").select(
        "source_id", *clusters.columns
    )


def get_latest_revisions(claims: DataFrame) -> DataFrame:
    """Return each claim's latest revision. The other columns break ties, so the result is independent of row order."""
    sort_cols = [
        "updated_at",
        "statement",
        "claim_type",
        "source_ids",
        "assumption_ids",
        "status",
    ]
    latest = (
        claims.filter("claim_id IS NOT NULL")
        .groupBy("claim_id")
        .agg(F.max(F.struct(*sort_cols)).alias("won"))
    )
    return latest.select("claim_id", "won.*").select(claims.columns)
