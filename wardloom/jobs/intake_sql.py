"""DuckDB SQL equivalents of the intake jobs."""

from wardloom.jobs.common_sql import (
    day,
    parse_objection,
    sex,
    status,
    trim_spaces,
    with_ctes,
)
from wardloom.sources.layouts import EXTRACT_COLUMNS, date_columns

_ALL_COLUMNS = dict.fromkeys(
    column for columns in EXTRACT_COLUMNS.values() for column in columns
)

_DATA_LINES_SQL = with_ctes(
    """
    SELECT l.*, h.fields AS header
    FROM unquoted l JOIN unquoted h ON h.fichier = l.fichier AND h.is_header
    WHERE NOT l.is_header AND trim(l.texte, ' ') <> ''""",
    split=r"""
        SELECT *, ligne_id = min(ligne_id) OVER (PARTITION BY fichier) AS is_header,
            regexp_extract_all(',' || texte, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1) AS written
        FROM lignes_csv""",
    unquoted=r"""
        SELECT *, [nullif(CASE WHEN f[1] = '"'
            THEN replace(regexp_replace(f, '^"((?:[^"]|"")*)"?', '\1'), '""', '"')
            ELSE f END, '') FOR f IN written] AS fields
        FROM split""",
)

READ_CSV_EXTRACTS = f"""
    SELECT fichier, extrait,
        {", ".join(f"fields[list_position(header, '{column}')] AS {column}" for column in _ALL_COLUMNS)}
    FROM ({_DATA_LINES_SQL})"""

QUARANTINE_CSV_LINES = f"""
    SELECT ligne_id, fichier,
        CASE WHEN regexp_full_match(written[-1], '"(?:[^"]|"")*') THEN 'unclosed_quote'
            WHEN len(fields) < len(header) THEN 'too_few_fields'
            WHEN len(fields) > len(header) THEN 'too_many_fields' END AS reason,
        len(header)::INT AS expected_fields, len(fields)::INT AS found_fields, texte
    FROM ({_DATA_LINES_SQL}) WHERE reason IS NOT NULL"""

PROFILE_SOURCES = "\nUNION ALL ".join(
    f"""
    SELECT '{source}' AS source, '{column}' AS field, count(*) AS row_count,
        count(*) - count(v) AS null_count,
        count(*) FILTER (regexp_full_match(v, ' +')) AS blank_count,
        count(*) FILTER (NOT regexp_full_match(v, ' +') AND ' ' IN (v[1], v[-1])) AS padded_count,
        count(DISTINCT v) AS distinct_count, max(length(v))::INT AS max_length
    FROM (SELECT nullif({column}, '') AS v FROM {source})"""
    for source, columns in EXTRACT_COLUMNS.items()
    for column in columns
)


def _build_value_counts_sql(source: str, column: str) -> str:
    return f"""
        SELECT '{column}' AS field, {column} AS raw, count(*) AS row_count
        FROM {source} WHERE {column} <> '' GROUP BY {column}"""


PARSE_DATES = with_ctes(
    f"""
    SELECT field, raw, {day("raw")} AS parsed,
        CASE WHEN parsed IS NULL THEN NULL
            WHEN trim(raw, ' ')[5] = '-' THEN 'yyyy-MM-dd'
            WHEN trim(raw, ' ')[3] = '/' THEN 'dd/MM/yyyy'
            WHEN trim(raw, ' ')[3] = '-' THEN 'dd-MM-yyyy'
            ELSE 'yyyy/MM/dd' END AS layout,
        row_count
    FROM spellings""",
    spellings="\nUNION ALL ".join(
        _build_value_counts_sql(source, column)
        for source in EXTRACT_COLUMNS
        for column in date_columns(source)
    ),
)

_DECODE_EXPRESSIONS = {
    ("patients", "sexe"): f"nullif({sex('raw')}, 'unknown')",
    ("identifiants_ipp", "statut"): f"""
        CASE WHEN {status("raw")} IN ('ACTIF', 'DEPRECIE') THEN {status("raw")} END""",
    (
        "adresses",
        "type_adresse",
    ): """
        CASE lower(trim(raw, ' '))
        WHEN 'ancienne' THEN 'old' WHEN 'actuelle' THEN 'home' WHEN 'domicile' THEN 'home' END""",
    ("opposition_recherche", "opposition"): f"({parse_objection('raw')})::VARCHAR",
}
CODE_VALUE_INVENTORY = "\nUNION ALL ".join(
    f"SELECT field, raw, {decode_expr} AS code, row_count FROM ({_build_value_counts_sql(*source_column)})"
    for source_column, decode_expr in _DECODE_EXPRESSIONS.items()
)


def _build_failure_conditions(source: str) -> dict[str, str]:
    date_column_names = date_columns(source)
    invalid_date_conditions = (
        f"trim({column}, ' ') <> '' AND {day(column)} IS NULL"
        for column in date_column_names
    )
    failure_counts = {
        "key_present": "count(*) FILTER (coalesce(k, '') = '')",
        "dates_readable": f"count(*) FILTER ({' OR '.join(invalid_date_conditions)})",
    }
    if source in ("patients", "identifiants_ipp"):
        failure_counts["key_unique"] = "count(k) - count(DISTINCT k)"
    if source == "identifiants_ipp":
        is_known_status = f"{status('statut')} IN ('ACTIF', 'DEPRECIE')"
        failure_counts["status_known"] = (
            f"count(*) - count(*) FILTER ({is_known_status})"
        )
    else:
        is_registered = f"k IN (SELECT {trim_spaces('r.ipp')} FROM identifiants_ipp r)"
        failure_counts["key_registered"] = (
            f"count(k) - count(*) FILTER ({is_registered})"
        )
    if source == "opposition_recherche":
        failure_counts["answer_readable"] = (
            f"count(*) - count({parse_objection('opposition')})"
        )
    return failure_counts


INPUT_QUALITY_GATE = with_ctes(
    "SELECT *, failed * 100 <= row_count AS passed FROM checks",
    checks="\nUNION ALL ".join(
        f"""
        SELECT '{source}' AS source, '{rule}' AS rule, count(*) AS row_count, {count_expr} AS failed
        FROM (SELECT *, {trim_spaces("ipp")} AS k FROM {source})"""
        for source in EXTRACT_COLUMNS
        for rule, count_expr in _build_failure_conditions(source).items()
    ),
)
