"""DuckDB reference queries for the address jobs."""

from wardloom.jobs.common_sql import distance, normalize_for_search, with_ctes
from wardloom.jobs.consolidation_sql import LATEST_ADDRESS_FIRST, with_stages
from wardloom.jobs.publication_sql import PUBLISH_PATIENT_TABLE

STANDARDISE_STREET_LINES = with_stages(
    """
    SELECT ligne_adresse,
        nullif(array_to_string(words[:numbered], ' '), '') AS house_number,
        nullif(array_to_string(list_prepend(
            CASE words[numbered + 1]
                WHEN 'r' THEN 'rue' WHEN 'av' THEN 'avenue' WHEN 'bd' THEN 'boulevard'
                WHEN 'all' THEN 'allee' WHEN 'imp' THEN 'impasse' WHEN 'ch' THEN 'chemin'
                WHEN 'pl' THEN 'place' WHEN 'rte' THEN 'route' ELSE words[numbered + 1] END,
            words[numbered + 2:]), ' '), '') AS street,
        nullif(trim(ligne_adresse[comma + 1:], ' '), '') AS remark
    FROM worded""",
    cut_lines=r"""
        SELECT DISTINCT ligne_adresse,
            strpos(regexp_replace(ligne_adresse, '^(\d+),', '\1 ') || ',', ',') AS comma
        FROM address_rows WHERE ligne_adresse IS NOT NULL""",
    worded=rf"""
        SELECT *, string_split({normalize_for_search("ligne_adresse[:comma - 1]")}, ' ') AS words,
            CASE WHEN NOT regexp_full_match(words[1], '\d+') THEN 0
                WHEN words[2] IN ('bis', 'ter') THEN 2 ELSE 1 END AS numbered
        FROM cut_lines""",
)

_OFFICIAL = f"""
    SELECT *, {normalize_for_search("commune")} AS town, {normalize_for_search("nom_voie")} AS street FROM voies"""


def _placed(addresses: str) -> str:
    return f"""
        SELECT *, {normalize_for_search("ville")} AS town
        FROM {addresses} LEFT JOIN ({STANDARDISE_STREET_LINES}) USING (ligne_adresse)"""


REPAIR_POST_CODES = with_stages(
    """
    SELECT ipp, ligne_adresse, ville, code_postal,
        CASE WHEN codes IS NULL THEN 'unknown_town'
            WHEN list_contains(codes, code_postal) THEN 'valid'
            WHEN len(codes) = 1 THEN 'repaired' ELSE 'ambiguous' END AS status,
        if(status = 'repaired', codes[1], code_postal) AS final_code
    FROM with_codes""",
    official=_OFFICIAL,
    with_codes=f"""
        SELECT *, coalesce(
            (SELECT list(DISTINCT o.code_postal) FROM official o
                WHERE o.town = a.town AND o.street = a.street),
            (SELECT list(DISTINCT o.code_postal) FROM official o WHERE o.town = a.town)) AS codes
        FROM ({_placed("address_rows")}) a""",
)

MATCH_MISSPELT_STREETS = with_stages(
    """
    SELECT town, street, row_count, if(edits <= 2, voie_id, NULL) AS voie_id,
        if(edits <= 2, edits, NULL)::INT AS distance
    FROM nearest WHERE edits > 0""",
    official=f"FROM ({_OFFICIAL}) WHERE street IS NOT NULL",
    unlisted=f"""
        SELECT town, street, count(*) AS row_count
        FROM ({_placed("address_rows")}) ANTI JOIN official USING (town, street)
        WHERE street IS NOT NULL GROUP BY ALL""",
    nearest=f"""
        SELECT u.*, o.voie_id, {distance("u.street", "o.street")} AS edits
        FROM unlisted u JOIN official o USING (town)
        QUALIFY 1 = row_number() OVER (PARTITION BY town, u.street ORDER BY edits, voie_id)""",
)

MERGE_ADDRESS_VARIANTS = with_stages(f"""
    SELECT ipp, town, street, house_number, count(*) OVER place AS row_count,
        count(DISTINCT line_key) OVER place AS spelling_count,
        min(date_debut) OVER place AS first_start, ligne_adresse, code_postal, date_debut, date_fin
    FROM ({_placed("remapped")}) WHERE street IS NOT NULL
    WINDOW place AS (PARTITION BY ipp, town, street, house_number)
    QUALIFY 1 = row_number() OVER (place ORDER BY {LATEST_ADDRESS_FIRST})""")

CURRENT_ADDRESS = with_stages(
    """
    SELECT ipp, coalesce(total, 0)::INT AS current_count,
        ligne_adresse, code_postal, ville, pays, date_debut
    FROM published LEFT JOIN valid_today USING (ipp)""",
    valid_today=f"""
        SELECT *, count(*) OVER (PARTITION BY ipp) AS total FROM entries
        WHERE type_adresse IS DISTINCT FROM 'ancienne'
            AND (date_debut IS NULL OR date_debut <= DATE '2024-06-30')
            AND (date_fin IS NULL OR date_fin >= DATE '2024-06-30')
        QUALIFY 1 = row_number() OVER (PARTITION BY ipp ORDER BY {LATEST_ADDRESS_FIRST})""",
)

ADDRESS_GAPS_AND_OVERLAPS = with_stages(
    """
    SELECT ipp, (SELECT count(*) FROM spans s WHERE s.ipp = d.ipp)::INT AS address_count,
        min(since) AS first_day, max(since) - 1 AS last_day,
        coalesce(sum(days) FILTER (depth = 0), 0)::INT AS gap_days,
        coalesce(sum(days) FILTER (depth > 1), 0)::INT AS overlap_days
    FROM depths d GROUP BY ipp""",
    spans="""
        SELECT ipp, date_debut AS since, least(date_fin, DATE '2024-06-30') + 1 AS until
        FROM entries SEMI JOIN published USING (ipp) WHERE since < until""",
    depths="""
        SELECT ipp, since, lead(since) OVER (PARTITION BY ipp ORDER BY since) - since AS days,
            (SELECT count(*) FROM spans s
                WHERE s.ipp = b.ipp AND s.since <= b.since AND b.since < s.until) AS depth
        FROM (SELECT ipp, since FROM spans UNION SELECT ipp, until FROM spans) b""",
)

SHARED_ADDRESSES = with_stages(
    f"""
    SELECT town, street, house_number, count(*) AS patient_count,
        count(DISTINCT {normalize_for_search("nom_naissance")}) AS family_count
    FROM ({_placed(f"({CURRENT_ADDRESS})")}) JOIN published USING (ipp)
    WHERE town || street || house_number IS NOT NULL GROUP BY ALL HAVING patient_count > 1"""
)

RELOCATION_FLOWS = with_stages(
    """
    SELECT from_town, to_town, year(date_debut)::INT AS move_year, count(*) AS move_count,
        count(DISTINCT ipp) AS patient_count
    FROM steps WHERE from_town <> to_town GROUP BY ALL""",
    steps=f"""
        SELECT *, {normalize_for_search("ville")} AS to_town,
            lead(to_town) OVER (PARTITION BY ipp ORDER BY {LATEST_ADDRESS_FIRST}) AS from_town
        FROM entries SEMI JOIN published USING (ipp)
        WHERE date_debut IS NOT NULL AND to_town IS NOT NULL""",
)

POPULATION_BY_AGE_AND_AREA = with_ctes(
    r"""
    SELECT if(regexp_full_match(code, '\d{5}'), code[:2], 'unknown') AS area, gender,
        CASE WHEN born IS NULL OR born > DATE '2024-06-30' OR born = DATE '1900-01-01'
            THEN 'unknown'
            WHEN born > DATE '2006-06-30' THEN '0-17' WHEN born > DATE '1984-06-30' THEN '18-39'
            WHEN born > DATE '1959-06-30' THEN '40-64' WHEN born > DATE '1944-06-30' THEN '65-79'
            ELSE '80+' END AS age_band,
        count(*) AS patient_count, count(*) FILTER (len(identifier) > 1) AS merged_count
    FROM living GROUP BY ALL""",
    living=f"""
        SELECT *, birthDate::DATE AS born,
            [a.postalCode FOR a IN address IF a.use = 'home'][-1] AS code
        FROM ({PUBLISH_PATIENT_TABLE}) WHERE active AND deceasedDateTime IS NULL""",
)
