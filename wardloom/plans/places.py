"""Normalise address lines and towns, and validate them against the official street list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardloom.functions import streets
from wardloom.functions.conditions import first_matching_rule
from wardloom.functions.text import search_form
from wardloom.operators.edit_distance import edit_distance_join
from wardloom.operators.skew import is_broadcastable, lookup_join
from wardloom.operators.survivors import greatest_per_key
from wardloom.plans.population import ADDRESS_ORDER, Population
from wardloom.sources.storage import checkpoint

PLACE_COLUMNS = ("town", "street", "house_number")
REPAIRED = "repaired"


def with_street(addresses: DataFrame) -> DataFrame:
    """Add the ``house_number`` and normalised ``street`` parsed from ``ligne_adresse``."""
    words = F.col("_words")
    return (
        addresses.withColumn(
            "_words", streets.normalize_street_address(F.col("ligne_adresse"))
        )
        .withColumn("house_number", streets.house_number(words))
        .withColumn("_words", streets.strip_house_number(words))
        .withColumn("street", streets.expand_street_type(words))
        .drop("_words")
    )


def with_place(addresses: DataFrame) -> DataFrame:
    """Add the `PLACE_COLUMNS`, which are equal across standard spelling variants of an address."""
    return with_street(addresses).withColumn("town", search_form(F.col("ville")))


def parse_address_lines(addresses: DataFrame) -> DataFrame:
    """Parse each distinct cleaned address line into house number, normalised street and remark."""
    lines = addresses.select("ligne_adresse").dropna().distinct()
    return with_street(lines).withColumn(
        "remark", streets.remark(F.col("ligne_adresse"))
    )


def merged_variants(population: Population) -> DataFrame:
    """Deduplicate spelling variants to one row per reference key and normalised address."""
    normalized = with_place(population.remapped_addresses).filter(
        F.col("street").isNotNull()
    )
    aggregates = {
        "row_count": F.count("*"),
        "spelling_count": F.count_distinct("line_key"),
        "first_start": F.min("date_debut"),
    }
    return greatest_per_key(
        normalized, ["ipp", *PLACE_COLUMNS], ADDRESS_ORDER, **aggregates
    ).select(
        "ipp",
        *PLACE_COLUMNS,
        *aggregates,
        "ligne_adresse",
        "code_postal",
        "date_debut",
        "date_fin"
    )


def _normalize_street_list(street_list: DataFrame) -> DataFrame:
    return street_list.select(
        search_form(F.col("commune")).alias("town"),
        search_form(F.col("nom_voie")).alias("street"),
        "code_postal",
        "voie_id",
    )


def repaired_post_codes(addresses: DataFrame, street_list: DataFrame) -> DataFrame:
    """Apply `with_checked_post_code` to the key, line, town and post code of cleaned addresses."""
    projected = addresses.select("ipp", "ligne_adresse", "ville", "code_postal")
    return with_checked_post_code(projected, street_list)


def with_checked_post_code(addresses: DataFrame, street_list: DataFrame) -> DataFrame:
    """Validate each cleaned address's post code against its street, falling back to its town.

    Adds ``status`` and ``final_code``. A code is replaced only if the street list gives exactly
    one candidate.
    """
    official_streets = _normalize_street_list(street_list)
    can_broadcast = is_broadcastable(street_list)
    df = with_place(addresses)
    for name, join_keys in (
        ("street_codes", ["town", "street"]),
        ("town_codes", ["town"]),
    ):
        lookup = official_streets.groupBy(*join_keys).agg(
            F.sort_array(F.collect_set("code_postal")).alias(name)
        )
        df = lookup_join(df, lookup, join_keys, "left", can_broadcast)

    candidates = F.coalesce("street_codes", "town_codes")
    original_code = F.col("code_postal")
    status_rules = {
        "unknown_town": candidates.isNull(),
        "valid": F.array_contains(candidates, original_code),
        REPAIRED: F.size(candidates) == 1,
    }
    status = first_matching_rule(status_rules, "ambiguous")
    final_code = F.when(status == REPAIRED, candidates[0]).otherwise(original_code)
    return df.select(
        *addresses.columns, status.alias("status"), final_code.alias("final_code")
    )


def find_misspelt_streets(
    addresses: DataFrame, street_list: DataFrame, max_distance: int
) -> DataFrame:
    """Return unlisted streets in known towns, with the closest match within ``max_distance`` edits."""
    join_keys = ["town", "street"]
    official_streets = checkpoint(
        _normalize_street_list(street_list)
        .dropna()
        .groupBy(*join_keys)
        .agg(F.min("voie_id").alias("voie_id"))
    )
    # Normalisation is the expensive step, so run it once per distinct spelling.
    spellings = addresses.groupBy("ligne_adresse", "ville").count().dropna()
    by_street = with_place(spellings).dropna(subset=join_keys).groupBy(*join_keys)
    unmatched = by_street.agg(F.sum("count").alias("row_count")).join(
        official_streets, join_keys, "left_anti"
    )
    towns = official_streets.select("town").distinct()
    misspelt = checkpoint(
        lookup_join(
            unmatched, towns, ["town"], "left_semi", is_broadcastable(official_streets)
        )
    )

    candidates = edit_distance_join(
        misspelt, official_streets, "town", "street", max_distance
    )
    best_matches = (
        candidates.join(
            official_streets.withColumnRenamed("street", "other"), ["town", "other"]
        )
        .groupBy(*join_keys)
        .agg(F.min(F.struct("distance", "voie_id")).alias("best"))
    )
    return misspelt.join(best_matches, join_keys, "left").select(
        *join_keys, "row_count", "best.voie_id", "best.distance"
    )
