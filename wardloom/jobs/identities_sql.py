"""DuckDB SQL equivalents of the identity jobs."""

from wardloom.jobs.common_sql import (
    distance,
    unnest_violated_rules,
    normalize_for_search,
    trim_spaces,
    with_ctes,
)
from wardloom.jobs.consolidation_sql import with_stages

_KEY_ROWS_SQL = "FROM registry_rows o WHERE o.ipp = r.ipp"
_PRINCIPAL_ROWS_SQL = "FROM registry_rows o WHERE o.ipp = r.ipp_principal"
_ANOMALY_RULES = {
    "repeated": "row_count > 1",
    "active_and_retired": "statut = 'ACTIF' AND key_retired",
    "several_principals": "principal_count > 1",
    "bad_status": "coalesce(statut, '') NOT IN ('ACTIF', 'DEPRECIE')",
    "active_with_principal": "statut = 'ACTIF' AND ipp_principal <> ipp",
    "no_principal": "statut = 'DEPRECIE' AND ipp_principal IS NULL",
    "own_principal": "statut = 'DEPRECIE' AND ipp_principal = ipp",
    "principal_unregistered": "statut = 'DEPRECIE' AND ipp_principal IS NOT NULL AND NOT known",
    "principal_retired": "statut = 'DEPRECIE' AND ipp_principal <> ipp AND principal_retired",
}
REGISTRY_ANOMALIES = with_stages(
    f"SELECT DISTINCT * FROM (SELECT ipp, {unnest_violated_rules(_ANOMALY_RULES)} AS anomaly FROM in_context)",
    in_context=f"""
        SELECT *, (SELECT count(*) {_KEY_ROWS_SQL}) AS row_count,
            (SELECT count(DISTINCT o.ipp_principal) {_KEY_ROWS_SQL}) AS principal_count,
            EXISTS ({_KEY_ROWS_SQL} AND o.statut = 'DEPRECIE') AS key_retired,
            EXISTS ({_PRINCIPAL_ROWS_SQL}) AS known,
            EXISTS ({_PRINCIPAL_ROWS_SQL} AND o.statut = 'DEPRECIE') AS principal_retired
        FROM registry_rows r WHERE ipp IS NOT NULL""",
)

REGISTRY_CURRENT_STATE = with_stages(
    """
    SELECT *, count(DISTINCT (statut, ipp_principal)) OVER (PARTITION BY ipp) AS state_count
    FROM registry_rows WHERE ipp IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY ipp ORDER BY
        date_modification DESC NULLS LAST, statut DESC NULLS LAST, ipp_principal DESC NULLS LAST)"""
)

# The longest acyclic path from each key, and the state of the last key on that path.
_CHAIN_TRAVERSAL_SQL = f"""
    WITH RECURSIVE state AS MATERIALIZED ({REGISTRY_CURRENT_STATE}),
    walk AS (
        SELECT ipp, ipp AS here, [ipp] AS path FROM state
        UNION ALL
        SELECT w.ipp, s.ipp_principal, list_append(w.path, s.ipp_principal)
        FROM walk w JOIN state s ON s.ipp = w.here
        WHERE s.statut = 'DEPRECIE' AND NOT list_contains(w.path, s.ipp_principal))
    SELECT w.*, s.ipp_principal AS returns_to,
        CASE WHEN s.ipp IS NULL THEN 'unregistered'
            WHEN s.statut = 'ACTIF' THEN 'resolved'
            WHEN s.statut IS DISTINCT FROM 'DEPRECIE' THEN 'bad_status'
            WHEN s.ipp_principal IS NULL THEN 'orphan'
            ELSE 'cycle' END AS outcome
    FROM walk w LEFT JOIN state s ON s.ipp = w.here
    QUALIFY len(w.path) = max(len(w.path)) OVER (PARTITION BY w.ipp)"""

RESOLVE_KEY_CHAINS = f"""
    SELECT ipp, outcome, CASE WHEN outcome <> 'cycle' THEN here END AS end_ipp,
        CASE WHEN outcome <> 'cycle' THEN len(path) - 1 END::INT AS hops
    FROM ({_CHAIN_TRAVERSAL_SQL})"""

KEY_CYCLES = with_ctes(
    """
    SELECT first_ipp, any_value(path) FILTER (ipp = first_ipp) AS members,
        count(*) FILTER (returns_to = ipp) AS member_count,
        count(*) FILTER (returns_to <> ipp) AS feeder_count
    FROM trapped GROUP BY first_ipp""",
    trapped=f"""
        SELECT *, list_min(path[list_position(path, returns_to):]) AS first_ipp
        FROM ({_CHAIN_TRAVERSAL_SQL}) WHERE outcome = 'cycle'""",
)

DUPLICATE_CANDIDATES = with_stages(
    f"""
    SELECT a.ipp AS ipp_a, b.ipp AS ipp_b, a.date_naissance,
        min({distance("a.label", "b.label")})::INT AS distance
    FROM names a JOIN names b ON a.date_naissance = b.date_naissance AND a.ipp < b.ipp
    GROUP BY ALL HAVING distance <= 2""",
    names=f"""
        SELECT ipp, date_naissance,
            {normalize_for_search("family")} || ' ' || {normalize_for_search("prenoms[1]")} AS label
        FROM (SELECT *, unnest([nom_naissance, nom_usuel]) AS family FROM published)
        WHERE date_naissance <> DATE '1900-01-01'""",
)

PERSON_CLUSTERS = with_stages(
    """
    SELECT ipp, cluster_ipp, count(*) OVER cluster AS key_count,
        count(p.ipp) OVER cluster AS published_count
    FROM smallest LEFT JOIN published p USING (ipp)
    WINDOW cluster AS (PARTITION BY cluster_ipp)""",
    edges=f"""
        SELECT unnest([a, b]) AS one, unnest([b, a]) AS other FROM (
            SELECT ipp AS a, ipp_ref AS b FROM links WHERE statut = 'DEPRECIE'
            UNION SELECT ipp_a, ipp_b FROM ({DUPLICATE_CANDIDATES})
            UNION SELECT trim(ipp_a, ' '), trim(ipp_b, ' ') FROM paires_revues WHERE meme_personne)
        WHERE a <> b AND a <> '' AND b <> ''""",
    smallest="""
        WITH RECURSIVE reach AS (
            SELECT one AS ipp, one AS origin FROM edges
            UNION
            SELECT e.other, r.origin FROM reach r JOIN edges e ON e.one = r.ipp
            WHERE r.origin < e.other)
        SELECT ipp, min(origin) AS cluster_ipp FROM reach GROUP BY ipp""",
)

MERGE_CONFIRMED_DUPLICATES = with_stages(
    """
    SELECT ipp, principal_ipp, key_count,
        CASE WHEN principal_ipp IN (FROM disputed) THEN 'hold'
            WHEN ipp = principal_ipp THEN 'keep' ELSE 'retire' END AS action
    FROM members""",
    usable=f"""
        FROM ({RESOLVE_KEY_CHAINS})
        WHERE outcome = 'resolved' AND end_ipp IN (SELECT ipp FROM records)""",
    verdicts=f"""
        SELECT a.end_ipp AS a, b.end_ipp AS b, meme_personne FROM paires_revues
        JOIN usable a ON a.ipp = {trim_spaces("ipp_a")} JOIN usable b ON b.ipp = {trim_spaces("ipp_b")}
        WHERE a.end_ipp <> b.end_ipp""",
    edges="SELECT unnest([a, b]) AS one, unnest([b, a]) AS other FROM verdicts WHERE meme_personne",
    members=f"""
        WITH RECURSIVE reach AS (
            SELECT one AS ipp, one AS mate FROM edges
            UNION
            SELECT r.ipp, e.other FROM reach r JOIN edges e ON e.one = r.mate)
        SELECT r.ipp, first(mate ORDER BY date_modification NULLS LAST, mate) AS principal_ipp,
            count(*) AS key_count
        FROM reach r JOIN ({REGISTRY_CURRENT_STATE}) s ON s.ipp = r.mate GROUP BY r.ipp""",
    disputed="""
        SELECT x.principal_ipp FROM verdicts JOIN members x ON x.ipp = a JOIN members y ON y.ipp = b
        WHERE NOT meme_personne AND x.principal_ipp = y.principal_ipp""",
)
