"""DuckDB SQL for the expected contents of the feed tables after all messages are processed."""

from wardloom.jobs.common_sql import with_ctes
from wardloom.jobs.consolidation_sql import (
    CLEAN_PATIENT_COLUMNS,
    CLEAN_REGISTRY_COLUMNS,
    with_stages,
)
from wardloom.jobs.publication_sql import documents, build_patient_table_sql

_FIELDS = "nom_naissance, nom_usuel, prenoms, date_naissance, sexe, date_deces, date_fin_validite"
_WINNING = """WHERE ipp IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY ipp ORDER BY emis_le DESC, maj_id DESC)"""
_REGISTRY_MESSAGES = f"""
    SELECT DISTINCT maj_id, emis_le, {CLEAN_REGISTRY_COLUMNS} FROM identifiants_maj"""

STREAM_LAND_UPDATES = f"""
    SELECT DISTINCT maj_id, emis_le, recu_le, {CLEAN_PATIENT_COLUMNS} FROM patients_maj"""

UPSERT_PATIENTS = with_stages(
    f"""
    SELECT ipp, {_FIELDS}, maj_id FROM winning
    UNION ALL SELECT *, NULL FROM records ANTI JOIN winning USING (ipp)""",
    winning=f"FROM ({STREAM_LAND_UPDATES}) {_WINNING}",
)

UPSERT_KEY_MAP = with_stages(
    """
    SELECT ipp, coalesce(ipp_principal, ipp) AS ipp_ref, statut, maj_id FROM winning
    WHERE statut = 'ACTIF' OR statut = 'DEPRECIE' AND ipp_principal IS NOT NULL
    UNION ALL SELECT *, NULL FROM links ANTI JOIN winning USING (ipp)""",
    winning=f"FROM ({_REGISTRY_MESSAGES}) {_WINNING}",
)

STREAM_REFRESH_RESOURCES = documents(
    build_patient_table_sql("2024-07-31", records=UPSERT_PATIENTS, links=UPSERT_KEY_MAP)
)

PATIENT_HISTORY = with_stages(
    f"""
    SELECT ipp, (row_number() OVER history)::INT AS version, {_FIELDS},
        emis_le AS valid_from, lead(emis_le) OVER history AS valid_to
    FROM changed WINDOW history AS (PARTITION BY ipp ORDER BY emis_le NULLS FIRST)""",
    states=f"""
        SELECT ipp, {_FIELDS}, emis_le FROM ({STREAM_LAND_UPDATES}) WHERE ipp IS NOT NULL
        QUALIFY maj_id = max(maj_id) OVER (PARTITION BY ipp, emis_le)
        UNION ALL SELECT *, NULL FROM records""",
    changed=f"""
        FROM states QUALIFY struct_pack({_FIELDS}) IS DISTINCT FROM
            lag(struct_pack({_FIELDS})) OVER (PARTITION BY ipp ORDER BY emis_le NULLS FIRST)""",
)

STREAM_LATEST_CONSENT = with_stages(
    """
    SELECT * FROM standing
    JOIN (SELECT ipp, count(*) AS answer_count FROM attached_answers GROUP BY ipp) USING (ipp)"""
)

STREAM_ROUTE_ADDRESSES = with_stages("""
    SELECT 'attached' AS route, * EXCLUDE (line_key) FROM remapped
    UNION ALL
    SELECT CASE WHEN ipp IS NULL THEN 'missing_key'
            WHEN ipp IN (SELECT ipp FROM registry_rows) THEN 'unusable_key'
            ELSE 'unknown_key' END,
        NULL, * EXCLUDE (line_key)
    FROM address_rows ANTI JOIN links USING (ipp)""")

STREAM_FEED_HEALTH = f"""
    SELECT date_trunc('hour', emis_le) AS hour_start, count(*) AS message_count,
        count(*) FILTER (recu_le > emis_le + INTERVAL 1 HOUR) AS late_count,
        count(*) FILTER (coalesce(ipp, '') = '') AS missing_key_count,
        count(*) FILTER (date_naissance IS NULL) AS bad_birth_count,
        count(*) FILTER (sexe = 'unknown') AS unknown_sex_count
    FROM ({STREAM_LAND_UPDATES}) GROUP BY hour_start"""

STREAM_EDIT_BURSTS = with_ctes(
    """
    SELECT ipp, min(emis_le) AS first_edit, max(emis_le) AS last_edit, count(*) AS message_count,
        last(maj_id ORDER BY emis_le, maj_id) AS last_maj_id
    FROM numbered GROUP BY ipp, burst""",
    marked=f"""
        SELECT *, emis_le > lag(emis_le) OVER (PARTITION BY ipp ORDER BY emis_le, maj_id)
            + INTERVAL 10 MINUTE AS opens
        FROM ({STREAM_LAND_UPDATES}) WHERE ipp IS NOT NULL""",
    numbered="""
        SELECT *, count(*) FILTER (opens) OVER (PARTITION BY ipp ORDER BY emis_le, maj_id) AS burst
        FROM marked""",
)

STREAM_PAIR_REGISTRATIONS = f"""
    SELECT a.maj_id, a.ipp, a.emis_le, count(r.maj_id) AS record_count,
        first(r.maj_id ORDER BY r.emis_le, r.maj_id) AS first_record_id
    FROM ({_REGISTRY_MESSAGES}) a
    LEFT JOIN ({STREAM_LAND_UPDATES}) r ON r.ipp = a.ipp
        AND r.emis_le BETWEEN a.emis_le - INTERVAL 1 HOUR AND a.emis_le + INTERVAL 1 HOUR
    WHERE a.statut = 'ACTIF' AND a.ipp IS NOT NULL GROUP BY ALL"""
