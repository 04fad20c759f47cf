"""DuckDB SQL equivalents of the end-to-end pipeline outputs."""

from wardloom.jobs.common_sql import with_ctes
from wardloom.jobs.consolidation_sql import with_stages
from wardloom.jobs.identities_sql import RESOLVE_KEY_CHAINS
from wardloom.jobs.intake_sql import READ_CSV_EXTRACTS
from wardloom.sources.layouts import EXTRACT_COLUMNS


def build_patient_table_sql(
    run_date: str = "2024-06-30", **stage_overrides: str
) -> str:
    """Build the query for the nested patient table, optionally overriding consolidation stages."""
    return with_stages(
        f"""
        SELECT ipp, 'Patient' AS resourceType, ipp AS id,
            list_prepend(
                {{'use': 'official', 'system': 'urn:example:ipp', 'value': ipp}},
                [{{'use': 'old', 'system': 'urn:example:ipp', 'value': k}} FOR k IN ipp_anciens]
            ) AS identifier,
            date_fin_validite IS NULL OR date_fin_validite > DATE '{run_date}' AS active,
            [n FOR n IN [
                {{'use': 'official', 'family': nom_naissance, 'given': prenoms}},
                {{'use': 'usual', 'family': nom_usuel, 'given': prenoms}}
            ] IF n.use = 'official' OR n.family IS NOT NULL] AS name,
            sexe AS gender,
            date_naissance::VARCHAR AS birthDate,
            date_deces::VARCHAR AS deceasedDateTime,
            coalesce([{{
                'use': CASE WHEN a.type_adresse = 'ancienne' THEN 'old' ELSE 'home' END,
                'line': [a.ligne_adresse], 'postalCode': a.code_postal, 'city': a.ville,
                'country': a.pays, 'period': {{'start': a.date_debut, 'end': a.date_fin}}
            }} FOR a IN adresses], []) AS address,
            CASE WHEN opposition IS NOT NULL THEN
                [{{'url': 'urn:example:opposition-recherche', 'valueBoolean': opposition}}]
            END AS extension
        FROM consolidated""",
        **stage_overrides,
    )


def to_json_without_nulls(struct_expr: str) -> str:
    """Return a SQL expression that converts a struct to a JSON object, omitting null fields."""
    return f"json_merge_patch('{{}}', to_json({struct_expr}))"


PATIENT_JSON_EXPR = to_json_without_nulls(f"""struct_pack(
        resourceType, id, identifier := [{to_json_without_nulls("i")} FOR i IN identifier], active,
        name := [{to_json_without_nulls("n")} FOR n IN name], gender, birthDate, deceasedDateTime,
        address := [{to_json_without_nulls("a")} FOR a IN address], extension)""")


def documents(table_sql: str) -> str:
    """Build a query that serialises a nested patient table to ``(ipp, fhir_json)`` rows."""
    return f"SELECT ipp, {PATIENT_JSON_EXPR}::VARCHAR AS fhir_json FROM ({table_sql})"


PUBLISH_PATIENT_TABLE = build_patient_table_sql()
PATIENT_DOCUMENTS = documents(PUBLISH_PATIENT_TABLE)

EXPORT_REJECT_LEDGER = with_stages("""
    SELECT nullif(ipp, '') AS ipp, 'IPP deprecie sans IPP principal' AS motif
    FROM registry_rows WHERE statut = 'DEPRECIE' AND ipp_principal IS NULL
    UNION ALL
    SELECT nullif(ipp, ''), 'opposition sur IPP inconnu du referentiel'
    FROM answer_rows ANTI JOIN registry_rows USING (ipp)""")

CONSOLIDATE_CSV_DELIVERY = with_ctes(
    PATIENT_DOCUMENTS,
    delivered=READ_CSV_EXTRACTS,
    **{
        name: f"SELECT {', '.join(columns)} FROM delivered WHERE extrait = '{name}'"
        for name, columns in EXTRACT_COLUMNS.items()
    },
)

CONSOLIDATE_THROUGH_CHAINS = documents(build_patient_table_sql(links=f"""
        SELECT ipp, end_ipp AS ipp_ref, if(hops = 0, 'ACTIF', 'DEPRECIE') AS statut
        FROM ({RESOLVE_KEY_CHAINS}) WHERE outcome = 'resolved'"""))
