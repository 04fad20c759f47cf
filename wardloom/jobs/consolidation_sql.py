"""DuckDB reference queries for the consolidation stages."""

from wardloom.jobs.common_sql import (
    day,
    parse_objection,
    sex,
    status,
    title_case,
    trim_spaces,
    upper,
    with_ctes,
)

CLEAN_PATIENT_COLUMNS = f"""
    {trim_spaces("ipp")} AS ipp,
    nullif({upper(trim_spaces("nom_naissance"))}, '') AS nom_naissance,
    nullif({upper(trim_spaces("nom_usuel"))}, '') AS nom_usuel,
    CASE WHEN NOT json_valid(prenoms) THEN NULL WHEN json_type(prenoms) = 'ARRAY'
        THEN [{title_case("trim(given, ' ')")} FOR given IN prenoms ->> '$[*]'] END AS prenoms,
    {day("date_naissance")} AS date_naissance,
    {sex("sexe")} AS sexe,
    {day("date_deces")} AS date_deces,
    {day("date_fin_validite")} AS date_fin_validite"""

CLEAN_REGISTRY_COLUMNS = f"""
    {trim_spaces("ipp")} AS ipp,
    {status("statut")} AS statut,
    {trim_spaces("ipp_principal")} AS ipp_principal"""

LATEST_ADDRESS_FIRST = """date_debut DESC NULLS LAST, date_fin DESC NULLS LAST,
    ligne_adresse DESC NULLS LAST, code_postal DESC NULLS LAST, ville DESC NULLS LAST,
    pays DESC NULLS LAST, type_adresse DESC NULLS LAST"""

LATEST_CONSENT_FIRST = "date_recueil DESC NULLS LAST, opposition DESC NULLS LAST"

# Each stage may reference the input tables and any earlier stage.
_STAGE_CTES = {
    "patient_rows": f"SELECT {CLEAN_PATIENT_COLUMNS} FROM patients",
    "registry_rows": f"""
        SELECT {CLEAN_REGISTRY_COLUMNS}, {day("date_modification")} AS date_modification
        FROM identifiants_ipp""",
    "address_rows": rf"""
        SELECT {trim_spaces("ipp")} AS ipp,
            {trim_spaces("ligne_adresse")} AS ligne_adresse,
            {trim_spaces("code_postal")} AS code_postal,
            {title_case(trim_spaces("ville"))} AS ville,
            {title_case(trim_spaces("pays"))} AS pays,
            lower({trim_spaces("type_adresse")}) AS type_adresse,
            {day("date_debut")} AS date_debut,
            {day("date_fin")} AS date_fin,
            regexp_replace(lower({trim_spaces("ligne_adresse")}), '[\s\v]+', ' ', 'g') AS line_key
        FROM adresses""",
    "answer_rows": f"""
        SELECT {trim_spaces("ipp")} AS ipp, {parse_objection("opposition")} AS opposition,
            {day("date_recueil")} AS date_recueil
        FROM opposition_recherche""",
    "records": """
        SELECT * FROM patient_rows WHERE ipp IS NOT NULL
        QUALIFY 1 = row_number() OVER (PARTITION BY ipp ORDER BY
            nom_naissance DESC NULLS LAST, nom_usuel DESC NULLS LAST,
            [coalesce('+' || given, '') FOR given IN prenoms] DESC NULLS LAST,
            date_naissance DESC NULLS LAST, sexe DESC, date_deces DESC NULLS LAST,
            date_fin_validite DESC NULLS LAST)""",
    "links": """
        SELECT DISTINCT ipp, coalesce(ipp_principal, ipp) AS ipp_ref, statut FROM registry_rows
        WHERE ipp IS NOT NULL
            AND (statut = 'ACTIF' OR statut = 'DEPRECIE' AND ipp_principal IS NOT NULL)""",
    "routes": "SELECT DISTINCT ipp, ipp_ref FROM links",
    "remapped": """
        SELECT r.ipp_ref AS ipp, a.ipp AS source_ipp, a.* EXCLUDE (ipp)
        FROM address_rows a JOIN routes r ON r.ipp = a.ipp""",
    "entries": f"""
        SELECT ipp, line_key, * EXCLUDE (ipp, line_key, source_ipp) FROM remapped
        QUALIFY 1 = row_number() OVER (
            PARTITION BY ipp, line_key ORDER BY {LATEST_ADDRESS_FIRST})""",
    "attached_answers": """
        SELECT r.ipp_ref AS ipp, opposition, date_recueil
        FROM answer_rows a JOIN routes r ON r.ipp = a.ipp""",
    "standing": f"""
        SELECT * FROM attached_answers
        QUALIFY 1 = row_number() OVER (PARTITION BY ipp ORDER BY {LATEST_CONSENT_FIRST})""",
    "published": """
        SELECT * FROM records WHERE ipp IN (SELECT ipp FROM links WHERE statut = 'ACTIF')""",
    "consolidated": f"""
        SELECT p.*, f.ipp_anciens, h.adresses, s.opposition, s.date_recueil
        FROM published p
        LEFT JOIN (
            SELECT ipp_ref, list(ipp ORDER BY ipp) AS ipp_anciens FROM links
            WHERE statut = 'DEPRECIE' GROUP BY ipp_ref) f ON f.ipp_ref = p.ipp
        LEFT JOIN (
            SELECT ipp, list_reverse(list(
                struct_pack(
                    date_debut, date_fin, ligne_adresse, code_postal, ville, pays, type_adresse)
                ORDER BY {LATEST_ADDRESS_FIRST})) AS adresses
            FROM entries GROUP BY ipp) h ON h.ipp = p.ipp
        LEFT JOIN standing s ON s.ipp = p.ipp""",
}


def with_stages(statement: str, **ctes: str) -> str:
    """Wrap ``statement`` with the stage CTEs it depends on; ``ctes`` override or extend them."""
    available_ctes = {**_STAGE_CTES, **ctes}
    required_ctes, combined_sql = {}, statement
    for name, sql in reversed(available_ctes.items()):
        if name in combined_sql:
            required_ctes[name], combined_sql = sql, combined_sql + sql
    return with_ctes(statement, **dict(reversed(required_ctes.items())))


CLEAN_PATIENTS = with_stages("FROM records")
CLEAN_ADDRESSES = with_stages("FROM address_rows")
CLEAN_CONSENTS = with_stages("FROM answer_rows")
KEY_MAP = with_stages("FROM links")
REMAP_ADDRESSES = with_stages("FROM remapped")
DEDUPE_ADDRESSES = with_stages("FROM entries")
LATEST_CONSENT = with_stages("FROM standing")
CONSOLIDATE_PATIENTS = with_stages("FROM consolidated")
