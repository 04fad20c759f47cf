"""DuckDB reference queries for the audit jobs."""

from wardloom.jobs.common_sql import (
    union_for_each,
    unnest_violated_rules,
    normalize_for_search,
    trim_spaces,
)
from wardloom.jobs.consolidation_sql import CLEAN_REGISTRY_COLUMNS, with_stages
from wardloom.sources.layouts import EXTRACT_COLUMNS

_IS_PUBLISHED = "IN (SELECT ipp FROM published)"


def _build_row_outcomes_sql(source: str) -> str:
    """Build a query for each extract row's reject reason and the number of patients it maps to."""
    raw_values = (
        f"[{', '.join(f't.{name}' for name in EXTRACT_COLUMNS[source])}] AS raw_values"
    )
    cleaned_columns = f"{trim_spaces('ipp')} AS ipp"
    patient_count_expr = "1"
    unmapped_cases = """
        WHEN NOT EXISTS (FROM registry_rows r WHERE r.ipp = x.ipp) THEN 'unknown_key'
        WHEN NOT EXISTS (FROM links l WHERE l.ipp = x.ipp) THEN 'unusable_key'"""
    if source == "identifiants_ipp":
        cleaned_columns = CLEAN_REGISTRY_COLUMNS
        reject_cases = f"""
            WHEN coalesce(statut, '') NOT IN ('ACTIF', 'DEPRECIE') THEN 'bad_status'
            WHEN statut = 'DEPRECIE' AND ipp_principal IS NULL THEN 'no_principal'
            WHEN if(statut = 'ACTIF', ipp, ipp_principal) NOT {_IS_PUBLISHED} THEN 'no_patient'"""
    elif source == "patients":
        reject_cases = (
            f"{unmapped_cases} WHEN ipp NOT {_IS_PUBLISHED} THEN 'retired_record'"
        )
    else:
        patient_count_expr = f"(SELECT count(*) FROM routes r WHERE r.ipp = x.ipp AND ipp_ref {_IS_PUBLISHED})"
        reject_cases = (
            f"{unmapped_cases} WHEN {patient_count_expr} = 0 THEN 'no_patient'"
        )
    return f"""
        SELECT '{source}' AS source, ipp,
            CASE WHEN ipp IS NULL THEN 'missing_key' {reject_cases} END AS reason,
            raw_values, {patient_count_expr} AS reached
        FROM (SELECT {cleaned_columns}, {raw_values} FROM {source} t) x"""


_ROW_OUTCOMES_SQL = "\nUNION ALL ".join(map(_build_row_outcomes_sql, EXTRACT_COLUMNS))

FULL_REJECT_LEDGER = with_stages(
    "SELECT * EXCLUDE (reached) FROM fates WHERE reason IS NOT NULL",
    fates=_ROW_OUTCOMES_SQL,
)

ROW_ACCOUNTING = with_stages(
    """
    SELECT s.source, count(f.source) AS input_rows,
        coalesce(sum(reached - 1) FILTER (reason IS NULL), 0)::BIGINT AS copies,
        count(reason) AS rejected,
        (coalesce(sum(reached) FILTER (reason IS NULL), 0) - s.total)::BIGINT AS superseded,
        s.total::BIGINT AS published
    FROM shown s LEFT JOIN fates f USING (source) GROUP BY s.source, s.total""",
    fates=_ROW_OUTCOMES_SQL,
    shown="""
        SELECT 'patients' AS source, count(*) AS total FROM consolidated
        UNION ALL SELECT 'identifiants_ipp', count(*) + coalesce(sum(len(ipp_anciens)), 0)
            FROM consolidated
        UNION ALL SELECT 'adresses', coalesce(sum(len(adresses)), 0) FROM consolidated
        UNION ALL SELECT 'opposition_recherche', count(*)
            FROM consolidated SEMI JOIN standing USING (ipp)""",
)

REJECT_RATE_BY_MONTH = with_stages(
    """
    SELECT source, coalesce(left(start::VARCHAR, 7), 'unknown') AS month, row_count, rejected,
        rejected / row_count AS reject_rate,
        (SELECT sum(e.rejected) / sum(e.row_count) FROM totals e WHERE e.source = m.source
            AND e.start < m.start AND e.start >= m.start - INTERVAL 12 MONTH) AS baseline_rate
    FROM totals m""",
    totals="""
        SELECT source, date_trunc('month', dated)::DATE AS start, count(*) AS row_count,
            count(*) FILTER (is_reject) AS rejected
        FROM (
            SELECT 'identifiants_ipp' AS source, date_modification AS dated,
                statut = 'DEPRECIE' AND ipp_principal IS NULL AS is_reject
            FROM registry_rows
            UNION ALL
            SELECT 'opposition_recherche', date_recueil,
                NOT EXISTS (FROM registry_rows r WHERE r.ipp = a.ipp)
            FROM answer_rows a)
        GROUP BY ALL""",
)

_DIFFERING_FIELDS_SQL = ", ".join(
    f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END"
    for name in EXTRACT_COLUMNS["patients"]
)
CONFLICTING_DUPLICATES = with_stages(
    f"""
    SELECT * REPLACE ([f FOR f IN differing_fields IF f IS NOT NULL] AS differing_fields) FROM (
        SELECT ipp, count(*) AS row_count, count(DISTINCT p) AS variant_count,
            [{_DIFFERING_FIELDS_SQL}] AS differing_fields
        FROM patient_rows p WHERE ipp IS NOT NULL GROUP BY ipp HAVING variant_count > 1)"""
)

RETIRED_RECORD_DIFFERENCES = with_stages(
    union_for_each(
        """
        SELECT r.ipp AS retired_ipp, p.ipp AS principal_ipp, '{name}' AS field,
            if(p.{name} IS NULL, 'only_retired', 'different') AS kind,
            r.{name} AS retired_value, p.{name} AS principal_value
        FROM links l JOIN as_text r ON r.ipp = l.ipp JOIN as_text p ON p.ipp = l.ipp_ref
        WHERE l.statut = 'DEPRECIE'
            AND r.{name} IS NOT NULL AND r.{name} IS DISTINCT FROM p.{name}""",
        [
            "nom_naissance",
            "nom_usuel",
            "prenoms",
            "date_naissance",
            "sexe",
            "date_deces",
        ],
    ),
    as_text="""
        SELECT ipp, nom_naissance, nom_usuel,
            nullif(array_to_string([g FOR g IN prenoms IF g <> ''], '|'), '') AS prenoms,
            date_naissance::VARCHAR AS date_naissance, nullif(sexe, 'unknown') AS sexe,
            date_deces::VARCHAR AS date_deces
        FROM records""",
)

_DATE_RULES = {
    "birth_in_future": "date_naissance > DATE '2024-06-30'",
    "death_in_future": "date_deces > DATE '2024-06-30'",
    "death_before_birth": "date_deces < date_naissance",
    "too_old": "date_deces IS NULL AND date_naissance < DATE '1904-06-30'",
    "address_before_birth": "list_min([a.date_debut FOR a IN adresses]) < date_naissance",
    "consent_before_birth": "date_recueil < date_naissance",
    "consent_after_death": "date_recueil > date_deces",
}
IMPLAUSIBLE_DATES = with_stages(
    f"SELECT ipp, {unnest_violated_rules(_DATE_RULES)} AS rule FROM consolidated"
)

_ADDRESS_COLUMNS_TEMPLATE = (
    "{0}.date_debut, {0}.date_fin, {0}.ligne_adresse, {0}.code_postal, {0}.ville, {0}.pays, "
    "{0}.type_adresse"
)
SUPERSEDED_ADDRESSES = with_stages(f"""
    SELECT r.ipp,
        CASE WHEN {normalize_for_search("r.ville")} <> {normalize_for_search("e.ville")} THEN 'other_town'
            WHEN r.code_postal <> e.code_postal THEN 'other_post_code'
            WHEN {normalize_for_search("e.ville")} IS NULL AND {normalize_for_search("r.ville")} IS NOT NULL
                OR e.code_postal IS NULL AND r.code_postal IS NOT NULL THEN 'lost_detail'
            ELSE 'older_entry' END AS kind,
        {_ADDRESS_COLUMNS_TEMPLATE.format("r")}, count(*) AS row_count,
        e.code_postal AS kept_code_postal, e.ville AS kept_ville
    FROM remapped r JOIN entries e ON e.ipp = r.ipp AND e.line_key IS NOT DISTINCT FROM r.line_key
    WHERE ({_ADDRESS_COLUMNS_TEMPLATE.format("r")}) IS DISTINCT FROM ({_ADDRESS_COLUMNS_TEMPLATE.format("e")})
    GROUP BY ALL""")
