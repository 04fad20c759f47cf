"""DuckDB SQL equivalents of the exchange jobs."""

from wardloom.jobs.api_sql import IDENTIFIER_INDEX
from wardloom.jobs.common_sql import (
    unnest_violated_rules,
    normalize_for_search,
    with_ctes,
)
from wardloom.jobs.consolidation_sql import with_stages


def _extract_json_string(json_expr: str, path: str = "$") -> str:
    return f"CASE WHEN json_type({json_expr}, '{path}') = 'VARCHAR' THEN ({json_expr} ->> '{path}') END"


def _extract_json_array(array_field: str) -> str:
    return f"json_extract(j, '$.{array_field}[*]')"


def _first(array_field: str, field: str, value: str) -> str:
    return f"[e FOR e IN {_extract_json_array(array_field)} IF {_extract_json_string('e', '$.' + field)} = '{value}'][1]"


def _parse_full_date(text_expr: str) -> str:
    matches_format = rf"regexp_full_match({text_expr}, '\d{{4}}-\d\d-\d\d') AND NOT starts_with({text_expr}, '0000')"
    return f"CASE WHEN {matches_format} THEN TRY_CAST({text_expr} AS DATE) END"


_PARSED_LINES_SQL = f"""
    SELECT *, CASE WHEN json_type(j) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
        WHEN {_extract_json_string("j", "$.resourceType")} IS DISTINCT FROM 'Patient' THEN 'not_patient'
        END AS fault
    FROM (SELECT *, CASE WHEN json_valid(texte) THEN texte::JSON END AS j
        FROM ressources_externes)"""

READ_EXTERNAL_RESOURCES = f"""
    SELECT ligne_id, emetteur, {_extract_json_string("j", "$.id")} AS id, {_extract_json_string("cited", "$.value")} AS local_ipp,
        CASE WHEN json_type(j, '$.active') = 'BOOLEAN'
            THEN (j ->> '$.active') = 'true' END AS active,
        {_extract_json_string("official", "$.family")} AS family,
        CASE WHEN json_type(official, '$.given') = 'ARRAY'
            THEN [{_extract_json_string("g")} FOR g IN json_extract(official, '$.given[*]')] END AS given,
        {_extract_json_string("j", "$.gender")} AS gender, {_parse_full_date(_extract_json_string("j", "$.birthDate"))} AS birth_date,
        {_extract_json_string("home", "$.postalCode")} AS postal_code, {_extract_json_string("home", "$.city")} AS city
    FROM (
        SELECT *, {_first("identifier", "system", "urn:example:ipp")} AS cited,
            {_first("name", "use", "official")} AS official,
            {_first("address", "use", "home")} AS home
        FROM ({_PARSED_LINES_SQL}) WHERE fault IS NULL)"""


def _is_invalid_code(json_expr: str, path: str, allowed_codes: str) -> str:
    is_allowed = (
        f"coalesce({_extract_json_string(json_expr, path)}, '') IN ({allowed_codes})"
    )
    return f"json_type({json_expr}, '{path}') <> 'NULL' AND NOT {is_allowed}"


_IS_INVALID_ADDRESS_USE = _is_invalid_code(
    "e", "$.use", "'home', 'work', 'temp', 'old', 'billing'"
)
_START, _END = (
    _parse_full_date(_extract_json_string("e", f"$.period.{bound}"))
    for bound in ("start", "end")
)
_VALIDATION_RULES = {
    "bad_id": "NOT regexp_full_match(coalesce(id, ''), '[A-Za-z0-9.-]{1,64}')",
    "repeated_id": "id IS NOT NULL AND ligne_id > first_line",
    "empty_value": "has_empty",
    "bad_active": "json_type(j, '$.active') NOT IN ('NULL', 'BOOLEAN')",
    "bad_gender": _is_invalid_code(
        "j", "$.gender", "'male', 'female', 'other', 'unknown'"
    ),
    "bad_birth_date": f"""json_type(j, '$.birthDate') <> 'NULL' AND coalesce({_parse_full_date("born")},
        {_parse_full_date("(born || '-01')")}, {_parse_full_date("(born || '-01-01')")}) IS NULL""",
    "bad_address_use": f"list_bool_or([{_IS_INVALID_ADDRESS_USE} FOR e IN {_extract_json_array('address')}])",
    "period_order": f"list_bool_or([{_END} < {_START} FOR e IN {_extract_json_array('address')}])",
}
VALIDATE_EXTERNAL_RESOURCES = with_ctes(
    f"""
    SELECT ligne_id, fault AS rule, emetteur FROM lines WHERE fault IS NOT NULL
    UNION ALL SELECT ligne_id, {unnest_violated_rules(_VALIDATION_RULES)}, emetteur FROM resources""",
    lines=_PARSED_LINES_SQL,
    resources=f"""
        SELECT *, {_extract_json_string("j", "$.id")} AS id, {_extract_json_string("j", "$.birthDate")} AS born,
            min(ligne_id) OVER (PARTITION BY emetteur, id) AS first_line,
            EXISTS (FROM json_tree(j) WHERE type = 'NULL'
                OR value::VARCHAR IN ('""', '[]', '{{}}')) AS has_empty
        FROM lines WHERE fault IS NULL""",
)

MATCH_EXTERNAL_PATIENTS = with_stages(
    """
    SELECT ligne_id,
        CASE WHEN k.found IS NOT NULL THEN 'identifier'
            WHEN d.found IS NOT NULL THEN 'demographics' ELSE 'none' END AS basis,
        len(coalesce(k.found, d.found, [])) AS candidate_count,
        CASE WHEN candidate_count = 1 THEN coalesce(k.found, d.found)[1] END AS ipp
    FROM received LEFT JOIN by_key k USING (ligne_id) LEFT JOIN by_name d USING (ligne_id)""",
    received=READ_EXTERNAL_RESOURCES,
    by_key=f"""
        SELECT ligne_id, list(DISTINCT ipp) AS found
        FROM received JOIN ({IDENTIFIER_INDEX}) ON identifier_value = local_ipp GROUP BY ALL""",
    by_name=f"""
        SELECT ligne_id, list(ipp) AS found FROM received JOIN published
            ON date_naissance = birth_date
            AND {normalize_for_search("nom_naissance")} = {normalize_for_search("family")}
            AND {normalize_for_search("prenoms[1]")} = {normalize_for_search("given[1]")}
        GROUP BY ALL""",
)
