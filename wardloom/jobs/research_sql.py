"""DuckDB SQL equivalents of the research jobs."""

from wardloom.jobs.addresses_sql import CURRENT_ADDRESS
from wardloom.jobs.common_sql import with_ctes
from wardloom.jobs.consolidation_sql import LATEST_CONSENT_FIRST, with_stages
from wardloom.jobs.identities_sql import PERSON_CLUSTERS

RESEARCH_COHORT = with_stages("""
    SELECT p.ipp,
        CASE WHEN s.ipp IS NULL THEN 'never_asked' WHEN opposition THEN 'opposed'
            WHEN NOT opposition THEN 'not_opposed' ELSE 'unreadable' END AS status,
        date_recueil, opposition IS FALSE AS released
    FROM published p LEFT JOIN standing s ON s.ipp = p.ipp""")


def _placed(level: int, birth_period: str, area: str) -> str:
    """Build the query for patients assigned to a generalisation level up to ``level``.

    Unions the previous level's result with the remaining patients in groups of at least ten.
    """
    previous_cte = f"placed_{level - 1}"
    return f"""
        SELECT * FROM (
            SELECT ipp, {level} AS level, sexe, {birth_period} AS birth_period, {area} AS area
            FROM people {f"ANTI JOIN {previous_cte} USING (ipp)" if level else ""})
        QUALIFY count(*) OVER (PARTITION BY sexe, birth_period, area) >= 10
        {f"UNION ALL FROM {previous_cte}" if level else ""}"""


# The research dataset without its pseudonyms, which depend on a secret.
COARSENED_RESEARCH_TRAITS = with_stages(
    "SELECT ipp, p.* EXCLUDE (ipp) FROM people LEFT JOIN placed_3 p USING (ipp)",
    people=f"""
        SELECT ipp, sexe,
            coalesce((nullif(date_naissance, DATE '1900-01-01')::VARCHAR)[:4], 'unknown') AS born,
            if(born = 'unknown', born, born[:3] || '0-' || born[:3] || '9') AS ten_years,
            if(regexp_full_match(code_postal, '[0-9]{{5}}'), code_postal[:2], 'unknown') AS home
        FROM published JOIN ({RESEARCH_COHORT}) USING (ipp) JOIN ({CURRENT_ADDRESS}) USING (ipp)
        WHERE released""",
    placed_0=_placed(0, "born", "home"),
    placed_1=_placed(1, "ten_years", "home"),
    placed_2=_placed(2, "ten_years", "'*'"),
    placed_3=_placed(3, "'*'", "'*'"),
)

CONSENT_COVERAGE = with_stages(
    """
    SELECT coalesce(sex, 'all') AS sexe, coalesce(decade, 'all') AS birth_decade,
        count(*) AS patient_count,
        count(*) FILTER (status = 'opposed') AS opposed,
        count(*) FILTER (status = 'not_opposed') AS not_opposed,
        count(*) FILTER (status = 'unreadable') AS unreadable,
        count(*) FILTER (status = 'never_asked') AS never_asked,
        (opposed + not_opposed) / patient_count AS known_share
    FROM people GROUP BY CUBE (sex, decade) HAVING patient_count > 0""",
    people=f"""
        SELECT sexe AS sex, status,
            coalesce((year(date_naissance) // 10 * 10)::VARCHAR, 'unknown') AS decade
        FROM published JOIN ({RESEARCH_COHORT}) USING (ipp)""",
)

CONSENT_PERIODS = with_stages(
    """
    SELECT ipp, date_recueil AS valid_from,
        lead(date_recueil) OVER (PARTITION BY ipp ORDER BY date_recueil) AS valid_to, opposition
    FROM turns""",
    daily="""
        SELECT ipp, date_recueil, bool_or(opposition) AS opposition FROM attached_answers
        WHERE date_recueil IS NOT NULL GROUP BY ALL""",
    turns="""
        FROM daily WINDOW days AS (PARTITION BY ipp ORDER BY date_recueil)
        QUALIFY row_number() OVER days = 1
            OR opposition IS DISTINCT FROM lag(opposition) OVER days""",
)

MONTHLY_CONSENT_CENSUS = with_ctes(
    """
    SELECT month_end,
        count(*) FILTER (covers AND opposition) AS opposed,
        count(*) FILTER (covers AND NOT opposition) AS not_opposed,
        count(*) FILTER (covers AND opposition IS NULL) AS unreadable,
        count(*) FILTER (starts AND opposition) AS raised,
        count(*) FILTER (starts AND NOT opposition AND was) AS withdrawn
    FROM (
        SELECT *, valid_to IS NULL OR valid_to > month_end AS covers,
            last_day(valid_from) = month_end AS starts
        FROM months JOIN periods ON valid_from <= month_end)
    GROUP BY month_end""",
    periods=f"""
        SELECT *, lag(opposition) OVER (PARTITION BY ipp ORDER BY valid_from) AS was
        FROM ({CONSENT_PERIODS})""",
    months="""
        SELECT last_day(unnest(generate_series(
            date_trunc('month', min(valid_from)), max(valid_from), INTERVAL 1 MONTH))) AS month_end
        FROM periods""",
)

MERGE_CONSENT_CHANGES = with_stages(
    """
    SELECT ipp, o.opposition AS own_opposition, o.date_recueil AS own_date,
        s.opposition AS merged_opposition, s.date_recueil AS merged_date,
        o.opposition IS TRUE AS objection_lost
    FROM published LEFT JOIN own_answers o USING (ipp) LEFT JOIN standing s USING (ipp)
    WHERE o.opposition IS DISTINCT FROM s.opposition""",
    own_answers=f"""
        FROM answer_rows
        QUALIFY 1 = row_number() OVER (PARTITION BY ipp ORDER BY {LATEST_CONSENT_FIRST})""",
)

SUGGEST_KEYS_FOR_UNKNOWN_CONSENTS = with_stages(
    """
    SELECT *, coalesce((
        SELECT list(DISTINCT meant ORDER BY meant) FROM slips s
        WHERE s.ipp = u.ipp AND meant IN (SELECT ipp FROM registry_rows)), []) AS candidates
    FROM unregistered u""",
    unregistered="""
        SELECT ipp, count(*) AS row_count, bool_or(opposition) IS TRUE AS any_objection
        FROM answer_rows ANTI JOIN registry_rows USING (ipp) WHERE ipp <> '' GROUP BY ipp""",
    alphabet="SELECT DISTINCT unnest(string_split(ipp, '')) AS letter FROM registry_rows",
    slips="""
        SELECT ipp, unnest([
            ipp[:i - 1] || letter || ipp[i + 1:], ipp[:i - 1] || letter || ipp[i:],
            ipp[:i - 1] || ipp[i + 1:],
            ipp[:i - 1] || ipp[i + 1] || ipp[i] || ipp[i + 2:]]) AS meant
        FROM (SELECT ipp, unnest(range(1, length(ipp) + 2)) AS i FROM unregistered), alphabet""",
)

OVERLOOKED_OBJECTIONS = with_stages(
    f"""
    SELECT c.ipp, c.date_recueil, a.ipp AS objection_ipp, a.date_recueil AS objection_date
    FROM ({RESEARCH_COHORT}) c
    JOIN persons own ON own.ipp = c.ipp
    JOIN persons other ON other.cluster_ipp = own.cluster_ipp
    JOIN answer_rows a ON a.ipp = other.ipp
    WHERE c.released AND a.opposition
        AND (c.date_recueil IS NULL OR a.date_recueil >= c.date_recueil)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY c.ipp ORDER BY a.date_recueil DESC NULLS LAST, a.ipp DESC)""",
    persons=PERSON_CLUSTERS,
)
