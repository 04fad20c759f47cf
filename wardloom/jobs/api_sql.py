"""DuckDB reference queries for the API jobs."""

from wardloom.jobs.addresses_sql import REPAIR_POST_CODES
from wardloom.jobs.common_sql import (
    union_for_each,
    unnest_violated_rules,
    normalize_for_search,
    with_ctes,
)
from wardloom.jobs.consolidation_sql import CONSOLIDATE_PATIENTS, with_stages
from wardloom.jobs.identities_sql import RESOLVE_KEY_CHAINS
from wardloom.jobs.publication_sql import (
    PATIENT_DOCUMENTS,
    PUBLISH_PATIENT_TABLE,
    documents,
    to_json_without_nulls,
)
from wardloom.jobs.updates_sql import STREAM_REFRESH_RESOURCES

IDENTIFIER_INDEX = with_stages("""
    SELECT *, count(DISTINCT ipp) OVER (PARTITION BY identifier_value) AS owner_count FROM (
        SELECT ipp AS identifier_value, 'official' AS identifier_use, ipp FROM published
        UNION ALL
        SELECT ipp, 'old', ipp_ref FROM links
        WHERE statut = 'DEPRECIE' AND ipp_ref IN (SELECT ipp FROM published))""")

NAME_SEARCH_INDEX = with_stages(f"""
    SELECT DISTINCT ipp, kind, {normalize_for_search("name")} AS term FROM (
        SELECT ipp, 'birth' AS kind, nom_naissance AS name FROM published
        UNION ALL SELECT ipp, 'usual', nom_usuel FROM published
        UNION ALL SELECT ipp, 'given', unnest(prenoms) FROM published)
    WHERE term IS NOT NULL""")

_PERIOD_RULES = {
    "empty_period": "a.period.start IS NULL AND a.period.end IS NULL",
    "period_order": "a.period.end < a.period.start",
}
_EMPTY_ADDRESS_PARTS_SQL = union_for_each(
    "SELECT ipp, path || '.{name}', 'empty_text' FROM places WHERE a.{name} = ''",
    ["postalCode", "city", "country"],
)


def _unnest_with_path(relation: str, prefix: str, array_expr: str, alias: str) -> str:
    return f"""
        SELECT ipp, {prefix} || '[' || (generate_subscripts({array_expr}, 1) - 1) || ']' AS path,
            unnest({array_expr}) AS {alias}
        FROM {relation}"""


VALIDATE_PATIENT_RESOURCES = with_ctes(
    f"""
    SELECT ipp, 'id' AS path, 'bad_id' AS rule FROM resources
    WHERE NOT regexp_full_match(id, '[A-Za-z0-9.-]{{1,64}}')
    UNION ALL SELECT ipp, 'address', 'empty_list' FROM resources WHERE len(address) = 0
    UNION ALL SELECT ipp, path || '.given', 'empty_list' FROM names WHERE len(n.given) = 0
    UNION ALL SELECT ipp, path, 'null_element' FROM texts WHERE t IS NULL
    UNION ALL SELECT ipp, path, 'empty_text' FROM texts WHERE t = ''
    UNION ALL SELECT ipp, path || '.value', 'empty_text' FROM identifiers WHERE i.value = ''
    UNION ALL {_EMPTY_ADDRESS_PARTS_SQL}
    UNION ALL SELECT ipp, path || '.period', {unnest_violated_rules(_PERIOD_RULES)} FROM places""",
    resources=PUBLISH_PATIENT_TABLE,
    identifiers=_unnest_with_path("resources", "'identifier'", "identifier", "i"),
    names=_unnest_with_path("resources", "'name'", "name", "n"),
    places=_unnest_with_path("resources", "'address'", "address", "a"),
    texts=_unnest_with_path("names", "path || '.given'", "n.given", "t")
    + " UNION ALL "
    + _unnest_with_path("places", "path || '.line'", "a.line", "t"),
)

_PRUNE_SQL = """
    SELECT * REPLACE (
        nullif(id, '') AS id,
        [struct_update(i, value := nullif(i.value, '')) FOR i IN identifier] AS identifier,
        [struct_update(n, given := nullif([g FOR g IN n.given IF g <> ''], []))
            FOR n IN name] AS name,
        CASE WHEN len(address) > 0 THEN [struct_update(a,
            line := nullif([l FOR l IN a.line IF l <> ''], []),
            postalCode := nullif(a.postalCode, ''),
            city := nullif(a.city, ''),
            country := nullif(a.country, ''),
            period := CASE WHEN coalesce(a.period.start, a.period.end) IS NOT NULL THEN a.period END
        ) FOR a IN address] END AS address)
    FROM unpruned"""
_PRUNED_TABLE_SQL = with_ctes(_PRUNE_SQL, unpruned=PUBLISH_PATIENT_TABLE)

EXPORT_PRUNED_RESOURCES = f"""
    SELECT ipp, lean.fhir_json, lean.fhir_json <> whole.fhir_json AS pruned
    FROM ({documents(_PRUNED_TABLE_SQL)}) lean JOIN ({PATIENT_DOCUMENTS}) whole USING (ipp)"""

# A pruned document of typical size can violate only these two profile rules.
RELEASE_VALID_RESOURCES = with_ctes(
    f"""
    SELECT ipp, errors = [] AS released, coalesce(repaired_count, 0)::INT AS repaired_count,
        errors, fhir_json
    FROM ({documents("FROM sent")}) JOIN faults USING (ipp) LEFT JOIN mended USING (ipp)""",
    resources=PUBLISH_PATIENT_TABLE,
    checked=f"SELECT DISTINCT * EXCLUDE (ipp) FROM ({REPAIR_POST_CODES})",
    mended="""
        SELECT ipp, list(struct_update(a, postalCode := final_code) ORDER BY place) AS history,
            count(*) FILTER (status = 'repaired') AS repaired_count
        FROM (
            SELECT ipp, unnest(address) AS a, generate_subscripts(address, 1) AS place
            FROM resources)
        JOIN checked ON ligne_adresse IS NOT DISTINCT FROM a.line[1]
            AND ville IS NOT DISTINCT FROM a.city AND code_postal IS NOT DISTINCT FROM a.postalCode
        GROUP BY ipp""",
    unpruned="""
        SELECT * EXCLUDE (history) REPLACE (history AS address)
        FROM resources LEFT JOIN mended USING (ipp)""",
    sent=_PRUNE_SQL,
    faults="""
        SELECT ipp, [rule FOR rule IN [
            if(regexp_full_match(id, '[A-Za-z0-9.-]{1,64}'), NULL, 'format'),
            if(list_bool_or([a.period.end < a.period.start FOR a IN address]), 'per-1', NULL)
        ] IF rule IS NOT NULL] AS errors
        FROM sent""",
)

_CONSENT_JSON = to_json_without_nulls("""{
    'resourceType': 'Consent', 'id': sha256(ipp), 'status': 'active',
    'scope': {'coding': [
        {'system': 'http://terminology.hl7.org/CodeSystem/consentscope', 'code': 'research'}]},
    'category': [{'coding': [{'system': 'http://loinc.org', 'code': '59284-0'}]}],
    'patient': {'reference': patient_reference}, 'dateTime': date_time,
    'policyRule': {'coding': [
        {'system': 'http://terminology.hl7.org/CodeSystem/v3-ActCode', 'code': 'OPTOUT'}]},
    'provision': {'type': provision_type}}""")
EXPORT_CONSENT_RESOURCES = with_stages(f"""
    SELECT 'Patient/' || ipp AS patient_reference,
        if(opposition, 'deny', 'permit') AS provision_type,
        date_recueil::VARCHAR AS date_time, {_CONSENT_JSON}::VARCHAR AS consent_json
    FROM standing SEMI JOIN published USING (ipp) WHERE opposition IS NOT NULL""")

EXPORT_CHANGED_RESOURCES = f"""
    SELECT ipp,
        CASE WHEN was.fhir_json IS NULL THEN 'created'
            WHEN now.fhir_json IS NULL THEN 'removed' ELSE 'updated' END AS change,
        now.fhir_json
    FROM ({PATIENT_DOCUMENTS}) was FULL JOIN ({STREAM_REFRESH_RESOURCES}) now USING (ipp)
    WHERE was.fhir_json IS DISTINCT FROM now.fhir_json"""

EXPORT_REPLACED_PATIENTS = with_ctes(
    """
    SELECT ipp, to_json({
        'resourceType': 'Patient',
        'id': ipp,
        'identifier': [{'use': 'old', 'system': 'urn:example:ipp', 'value': ipp}],
        'active': false,
        'link': [{'other': {'reference': 'Patient/' || end_ipp}, 'type': 'replaced-by'}]
    })::VARCHAR AS fhir_json
    FROM ends
    WHERE hops > 0 AND end_ipp IN (FROM with_document) AND ipp NOT IN (FROM with_document)""",
    ends=RESOLVE_KEY_CHAINS,
    with_document=f"SELECT ipp FROM ({CONSOLIDATE_PATIENTS})",
)
