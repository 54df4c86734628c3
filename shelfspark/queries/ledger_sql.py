"""DuckDB reference SQL for the ``ledger`` queries."""

from shelfspark.queries.baskets_sql import components

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\pZ]"

PRIMARY_KEYS = {
    "ledger_sources": "source_id",
    "ledger_claims": "claim_id",
    "ledger_contradictions": "contradiction_id",
    "ledger_gaps": "gap_id",
}


def blank(column: str) -> str:
    """Return a SQL predicate that is true when ``column`` is null, empty or only Unicode whitespace."""
    return f"regexp_full_match(coalesce({column}, ''), '{_WHITESPACE_PATTERN}*')"


def split_ids_sql(column: str) -> str:
    """Return SQL that splits a semicolon-delimited column into distinct, trimmed, non-empty IDs."""
    trimmed = f"regexp_replace(piece, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"
    return f"list_distinct([nullif({trimmed}, '') FOR piece IN string_split(coalesce({column}, ''), ';')])"


def _citations_sql(ref_kind: str) -> str:
    ref_ids = split_ids_sql(f"{ref_kind}_ids")
    return f"SELECT DISTINCT claim_id, unnest({ref_ids}) AS ref_id FROM ledger_claims WHERE claim_id IS NOT NULL"


def _unique_key_rows_sql(table: str) -> str:
    return f"SELECT * FROM {table} WHERE {PRIMARY_KEYS[table]} <> '' QUALIFY count(*) OVER (PARTITION BY {PRIMARY_KEYS[table]}) = 1"


_TOTAL_ROW_COUNT = " + ".join(
    f"(SELECT count(*) FROM {table})" for table in [*PRIMARY_KEYS, "ledger_assumptions"]
)
# CTEs for the sources and claims that pass the audit.
VALID_ROWS_CTES = f"""
WITH kept_sources AS (SELECT * FROM ({_unique_key_rows_sql("ledger_sources")}) WHERE NOT {blank("url")}),
kept_claims AS (
    SELECT * FROM (
        SELECT *, {split_ids_sql("source_ids")} AS s, {split_ids_sql("assumption_ids")} AS a FROM ({_unique_key_rows_sql("ledger_claims")}))
    WHERE len(s) + len(a) > 0 AND list_has_all((SELECT coalesce(list(source_id), []) FROM kept_sources), s)
        AND list_has_all((SELECT coalesce(list(assumption_id), []) FROM ledger_assumptions), a))"""
EVIDENCE_MANIFEST = f"""{VALID_ROWS_CTES}
SELECT *, {_TOTAL_ROW_COUNT} - sources - claims - contradictions - gaps - assumptions AS set_aside
FROM (SELECT 'research-evidence-v1' AS manifest_version, 'passed' AS status,
    (SELECT count(*) FROM kept_sources) AS sources, (SELECT count(*) FROM kept_claims) AS claims,
    (SELECT count(*) FROM ({_unique_key_rows_sql("ledger_contradictions")})) AS contradictions,
    (SELECT count(*) FROM ({_unique_key_rows_sql("ledger_gaps")})) AS gaps,
    (SELECT count(*) FROM ledger_assumptions) AS assumptions)"""

LEDGER_KEY_VIOLATIONS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, nullif({key}, '') AS key_value, count(*) AS row_count
    FROM {table} GROUP BY key_value HAVING key_value IS NULL OR count(*) > 1"""
    for table, key in PRIMARY_KEYS.items()
)

LEDGER_COUNT_CHECK = """
SELECT *, coalesce(expected_rows = actual_rows, true) AS passed FROM (
    SELECT 'ledger_sources' AS table_name, NULL::BIGINT AS expected_rows, count(*) AS actual_rows FROM ledger_sources
    UNION ALL SELECT 'ledger_claims', NULL, count(*) FROM ledger_claims
    UNION ALL SELECT 'ledger_contradictions', 6, count(*) FROM ledger_contradictions
    UNION ALL SELECT 'ledger_gaps', 14, count(*) FROM ledger_gaps
    UNION ALL SELECT 'ledger_assumptions', 7, count(*) FROM ledger_assumptions)"""

CLAIM_REFERENCES = " UNION ALL ".join(
    f"""SELECT claim_id, '{ref_kind}' AS ref_kind, ref_id,
        EXISTS (SELECT 1 FROM ledger_{ref_kind}s WHERE {ref_kind}_id = ref_id) AS is_known
    FROM ({_citations_sql(ref_kind)})""" for ref_kind in ["source", "assumption"]
)

SOURCES_WITHOUT_URL = f"""
SELECT source_id, title, CASE WHEN url IS NULL THEN 'missing' ELSE 'blank' END AS defect,
    (SELECT count(*) FROM ({_citations_sql("source")}) WHERE ref_id = source_id) AS citing_claims
FROM ledger_sources WHERE {blank("url")}"""

CONTESTED_CLAIMS = f"""
WITH cited AS ({_citations_sql("source")}),
sides AS (
    SELECT contradiction_id, unnest([source_a, source_b]) AS source_id, unnest([source_b, source_a]) AS rival
    FROM ledger_contradictions WHERE contradiction_id IS NOT NULL AND status = 'open')
SELECT cited.claim_id, source_id, count(DISTINCT contradiction_id) AS open_contradictions,
    count(too.ref_id) > 0 AS cites_both_sides
FROM cited JOIN sides ON cited.ref_id = source_id
LEFT JOIN cited too ON too.claim_id = cited.claim_id AND too.ref_id = rival AND too.ref_id <> source_id
GROUP BY ALL"""

ASSUMPTION_EXPOSURE = f"""
WITH cited AS (
    SELECT claim_id, unnest({split_ids_sql("assumption_ids")}) AS ref_id,
        len({split_ids_sql("assumption_ids")}) + len({split_ids_sql("source_ids")}) = 1 AS sole
    FROM ledger_claims),
states AS (
    SELECT assumption_id, min(CASE
        WHEN data_gap IS NULL THEN 4
        WHEN EXISTS (SELECT 1 FROM ledger_gaps WHERE gap_id = data_gap AND status = 'open') THEN 1
        WHEN EXISTS (SELECT 1 FROM ledger_gaps WHERE gap_id = data_gap) THEN 3 ELSE 2 END) AS state
    FROM ledger_assumptions GROUP BY assumption_id)
SELECT assumption_id, count(DISTINCT claim_id) AS claims, count(DISTINCT claim_id) FILTER (sole) AS sole_support_claims,
    ['open', 'unknown_gap', 'closed', 'none'][state] AS gap_state
FROM states LEFT JOIN cited ON ref_id = assumption_id GROUP BY assumption_id, state"""

_CONFLICT_EDGES = """
SELECT DISTINCT least(source_a, source_b) AS a, greatest(source_a, source_b) AS b FROM ledger_contradictions
WHERE status = 'open' AND source_a <> source_b
    AND source_a IN (SELECT source_id FROM ledger_sources) AND source_b IN (SELECT source_id FROM ledger_sources)"""
SOURCE_CONFLICT_CLUSTERS = f"""
WITH members AS ({components(_CONFLICT_EDGES)})
SELECT node AS source_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size, cluster_links
FROM members
JOIN (SELECT cluster_id, count(*) AS cluster_links FROM ({_CONFLICT_EDGES}) JOIN members ON node = a GROUP BY ALL)
USING (cluster_id)"""
