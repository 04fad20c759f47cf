"""Patient resources received from other healthcare facilities, one JSON document per line.

Scalar fields keep their JSON type, so that a number or a quoted "true" is detected as a type
mismatch rather than silently cast.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardloom.codes import IDENTIFIER_SYSTEM
from wardloom.functions import fhir
from wardloom.functions.conditions import all_matching_rules, first_matching_rule
from wardloom.functions.dates import is_partial_date, parse_iso_day
from wardloom.functions.text import search_form
from wardloom.operators.json_objects import SCALAR, with_parsed_object
from wardloom.operators.skew import find_heavy_keys, salted_join
from wardloom.plans import indexes
from wardloom.plans.population import Population
from wardloom.sources.storage import checkpoint

PATIENT_SHAPE = {
    **dict.fromkeys(["resourceType", "id", "active", "gender", "birthDate"], SCALAR),
    "identifier": [{"system": SCALAR, "value": SCALAR}],
    "name": [{"use": SCALAR, "family": SCALAR, "given": [SCALAR]}],
    "address": [
        {
            **dict.fromkeys(["use", "postalCode", "city"], SCALAR),
            "period": {"start": SCALAR, "end": SCALAR},
        }
    ],
}


def _parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line using `with_parsed_object` and record any error in ``fault``."""
    error_rules = {
        "not_object": F.col("members").isNull(),
        "not_patient": ~_member_text("resourceType").eqNullSafe("Patient"),
    }
    parsed = with_parsed_object(lines, "texte", PATIENT_SHAPE)
    return parsed.withColumn("fault", first_matching_rule(error_rules))


def _member(name: str) -> Column:
    return F.col("members")[name]


def _member_text(name: str) -> Column:
    return _member(name)["text"]


def _first(array_name: str, member: str, value: str) -> Column:
    return F.get(
        F.filter(_member(array_name), lambda entry: entry[member]["text"] == value), 0
    )


def flatten(lines: DataFrame, identifier_system: str = IDENTIFIER_SYSTEM) -> DataFrame:
    """Flatten each JSON line into one row. Split the result with `patients` and `unreadable`."""
    parsed = _parse_lines(lines).withColumns(
        {
            "local": _first("identifier", "system", identifier_system),
            "official": _first("name", "use", "official"),
            "home": _first("address", "use", "home"),
        }
    )
    return parsed.select(
        "ligne_id",
        "emetteur",
        _member_text("id").alias("id"),
        F.col("local.value.text").alias("local_ipp"),
        _member("active")["flag"].alias("active"),
        F.col("official.family.text").alias("family"),
        F.col("official.given.text").alias("given"),
        _member_text("gender").alias("gender"),
        parse_iso_day(_member_text("birthDate")).alias("birth_date"),
        F.col("home.postalCode.text").alias("postal_code"),
        F.col("home.city.text").alias("city"),
        "fault",
        F.when(F.col("fault").isNotNull(), F.col("texte")).alias("texte"),
    )


def patients(flattened: DataFrame) -> DataFrame:
    """Return the typed rows from `flatten` that were parsed as Patient resources."""
    return flattened.filter(F.col("fault").isNull()).drop("fault", "texte")


def unreadable(flattened: DataFrame) -> DataFrame:
    """Return the rejected rows from `flatten`, with their raw text and error code."""
    return flattened.filter(F.col("fault").isNotNull()).select(
        "ligne_id", "emetteur", "texte", "fault"
    )


def _member_rules() -> dict[str, Column]:
    def is_invalid_code(value: Column, value_set: tuple[str, ...]) -> Column:
        return value.isNotNull() & ~F.coalesce(
            value["text"].isin(*value_set), F.lit(False)
        )

    def has_reversed_period(address: Column) -> Column:
        start, end = (
            parse_iso_day(address["period"][m]["text"]) for m in ("start", "end")
        )
        return end < start

    addresses = _member("address")
    return {
        "bad_id": ~fhir.is_resource_id(_member_text("id")),
        "empty_value": F.col("has_empty_value"),
        "bad_active": _member("active").isNotNull()
        & _member("active")["flag"].isNull(),
        "bad_gender": is_invalid_code(_member("gender"), fhir.GENDERS),
        "bad_birth_date": _member("birthDate").isNotNull()
        & ~is_partial_date(_member_text("birthDate")),
        "bad_address_use": F.exists(
            addresses, lambda a: is_invalid_code(a["use"], fhir.ADDRESS_USES)
        ),
        "period_order": F.exists(addresses, has_reversed_period),
    }


def find_violations(lines: DataFrame) -> DataFrame:
    """Return ``(ligne_id, rule, emetteur)`` for each validation rule that a line violates.

    A line that is not a Patient object reports only that violation and skips all other checks.
    """
    is_patient = F.col("fault").isNull()
    failed_rules = F.when(is_patient, all_matching_rules(_member_rules())).otherwise(
        F.array("fault")
    )
    validated = checkpoint(
        _parse_lines(lines).select(
            "ligne_id",
            "emetteur",
            F.when(is_patient, _member_text("id")).alias("id"),
            failed_rules.alias("rules"),
        )
    )
    rows_with_id = validated.drop("rules").filter(F.col("id").isNotNull())
    duplicate_ids = (
        rows_with_id.groupBy("emetteur", "id")
        .agg(F.min("ligne_id").alias("first_line"), F.count("*").alias("lines"))
        .filter(F.col("lines") > 1)
    )
    duplicate_rows = salted_join(
        rows_with_id, duplicate_ids, ["emetteur", "id"]
    ).filter(F.col("ligne_id") > F.col("first_line"))
    row_violations = validated.select(
        "ligne_id", F.explode("rules").alias("rule"), "emetteur"
    )
    return row_violations.union(
        duplicate_rows.select("ligne_id", F.lit("repeated_id"), "emetteur")
    )


def _with_demographics(
    df: DataFrame,
    keep_cols: list[str],
    birth_date_col: str,
    family_col: str,
    given_col: str,
) -> DataFrame:
    return df.select(
        *keep_cols,
        F.col(birth_date_col).alias("born"),
        search_form(F.col(family_col)).alias("family"),
        search_form(F.get(given_col, 0)).alias("given"),
    )


def matches(external_patients: DataFrame, population: Population) -> DataFrame:
    """Match external `patients` to published ones by identifier, or else by name and birth date.

    Candidates are aggregated per join key first, so patients with the same name cause no join
    fan-out. An ambiguous match gets a null ``ipp``.
    """
    local_patients = _with_demographics(
        population.patients, ["ipp"], "date_naissance", "nom_naissance", "prenoms"
    )
    identifier_index = indexes.build_identifier_index(population).select(
        F.col("identifier_value").alias("local_ipp"), "ipp"
    )
    lookups = {
        "identifier": (identifier_index.distinct(), ["local_ipp"]),
        "demographics": (local_patients, ["born", "family", "given"]),
    }
    incoming = checkpoint(
        _with_demographics(
            external_patients,
            ["ligne_id", "local_ipp"],
            "birth_date",
            "family",
            "given",
        )
    )
    joined = incoming
    for basis, (candidates, join_keys) in lookups.items():
        match_summary = F.struct(
            F.count("*").alias("count"), F.min("ipp").alias("ipp")
        ).alias(basis)
        lookup = candidates.groupBy(*join_keys).agg(match_summary)
        joined = salted_join(
            joined, lookup, join_keys, "left", find_heavy_keys(incoming, join_keys)
        )

    best_match = F.coalesce(*lookups)
    basis = first_matching_rule(
        {name: F.col(name).isNotNull() for name in lookups}, "none"
    )
    return joined.select(
        "ligne_id",
        basis.alias("basis"),
        F.coalesce(best_match["count"], F.lit(0)).alias("candidate_count"),
        F.when(best_match["count"] == 1, best_match["ipp"]).alias("ipp"),
    )
