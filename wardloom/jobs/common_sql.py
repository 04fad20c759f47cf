"""Shared helpers for building the DuckDB reference queries.

The queries favour clarity over performance (self-joins, recursion, unbounded windows) and
define their own code lists to avoid sharing bugs with the Spark plans.
"""

_ONE_BYTE_LETTERS = "".join(chr(code) for code in range(40, 127))


def with_ctes(statement: str, **ctes: str) -> str:
    """Wrap ``statement`` in a query that defines each keyword argument as a named CTE."""
    definitions = ",\n".join(f"{name} AS ({sql})" for name, sql in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM ({statement})"


def union_for_each(template: str, names) -> str:
    """Substitute each name for ``{name}`` in ``template`` and combine the queries with UNION ALL."""
    return "\nUNION ALL ".join(template.replace("{name}", name) for name in names)


def trim_spaces(text: str) -> str:
    return f"trim(nullif({text}, ''), ' ')"


def upper(text: str) -> str:
    return f"upper(replace({text}, 'ß', 'ss'))"


def title_case(text: str) -> str:
    words = f"string_split(lower({text}), ' ')"
    return f"list_aggregate([upper(w[1]) || w[2:] FOR w IN {words}], 'string_agg', ' ')"


def day(text: str) -> str:
    value = f"trim({text}, ' ')"
    year_first = r"'\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d'"
    day_first = r"'\d\d-\d\d-\d{4}|\d\d/\d\d/\d{4}'"
    return f"""TRY_CAST(CASE
        WHEN contains({value}, '0000') THEN NULL
        WHEN regexp_full_match({value}, {year_first}) THEN replace({value}, '/', '-')
        WHEN regexp_full_match({value}, {day_first})
            THEN {value}[7:10] || '-' || {value}[4:5] || '-' || {value}[1:2]
        END AS DATE)"""


def sex(text: str) -> str:
    value = f"lower({trim_spaces(text)})"
    return f"""CASE WHEN {value} IN ('m', '1', 'homme', 'male') THEN 'male'
        WHEN {value} IN ('f', '2', 'femme', 'female') THEN 'female' ELSE 'unknown' END"""


def parse_objection(text: str) -> str:
    value = f"translate(lower({trim_spaces(text)}), 'éèêë', 'eeee')"
    return f"""CASE WHEN {value} IN ('o', 'oui', 'true', '1', 'oppose') THEN true
        WHEN {value} IN ('n', 'non', 'false', '0') THEN false END"""


def status(text: str) -> str:
    return f"translate({upper(trim_spaces(text))}, 'ÉÈÊË', 'EEEE')"


def normalize_for_search(text: str) -> str:
    normalized = rf"regexp_replace(lower(strip_accents({text})), '[^\p{{L}}\p{{Nd}}]+', ' ', 'g')"
    return f"nullif(trim({normalized}, ' '), '')"


def distance(left: str, right: str, metric: str = "levenshtein") -> str:
    """Build a string distance expression, mapping characters to one byte as DuckDB counts bytes."""
    alphabet = f"array_to_string(list_sort(list_distinct(string_split({left} || {right}, ''))), '')"
    single_byte_exprs = (
        f"translate({text}, {alphabet}, '{_ONE_BYTE_LETTERS}')"
        for text in (left, right)
    )
    return f"{metric}({', '.join(single_byte_exprs)})"


def unnest_violated_rules(rules: dict[str, str]) -> str:
    """Build a select expression that emits one row with the rule name for each true condition."""
    rule_cases = ", ".join(
        f"CASE WHEN {condition} THEN '{name}' END" for name, condition in rules.items()
    )
    return f"unnest([rule FOR rule IN [{rule_cases}] IF rule IS NOT NULL])"
