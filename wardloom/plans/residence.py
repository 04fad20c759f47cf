"""Current addresses and address history of published patients.

These plans use the flat, deduplicated address rows and never collect them into per-patient arrays.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardloom.codes import PLACEHOLDER_BIRTH_DATE
from wardloom.functions.coded import address_use
from wardloom.functions.conditions import first_matching_rule
from wardloom.functions.text import search_form
from wardloom.operators.sequences import with_neighbours
from wardloom.operators.skew import find_heavy_keys
from wardloom.operators.survivors import greatest_per_key
from wardloom.operators.timelines import compute_day_coverage
from wardloom.plans.places import PLACE_COLUMNS, with_place
from wardloom.plans.population import ADDRESS_ORDER, Population
from wardloom.sources.storage import checkpoint

# Minimum age of each band in completed years, oldest first.
AGE_BANDS = {"80+": 80, "65-79": 65, "40-64": 40, "18-39": 18, "0-17": 0}


def get_latest_valid_addresses(population: Population, run_date: date) -> DataFrame:
    """Count the home addresses valid on ``run_date`` per reference key and return the latest."""
    as_of_date = F.lit(run_date)
    current_addresses = population.addresses_by_patient.filter(
        (address_use(F.col("type_adresse")) == "home")
        & as_of_date.between(
            F.coalesce("date_debut", as_of_date), F.coalesce("date_fin", as_of_date)
        )
    )
    return greatest_per_key(
        current_addresses, ["ipp"], ADDRESS_ORDER, current_count=F.count("*")
    )


def with_current_address(population: Population, run_date: date) -> DataFrame:
    """Join each published record with its latest address valid on ``run_date``."""
    return population.patients_with(get_latest_valid_addresses(population, run_date))


def summarize_current_addresses(population: Population, run_date: date) -> DataFrame:
    """Return each patient's number of addresses valid on ``run_date`` and the latest of them."""
    current_count = (
        F.coalesce("current_count", F.lit(0)).cast("int").alias("current_count")
    )
    return with_current_address(population, run_date).select(
        "ipp",
        current_count,
        "ligne_adresse",
        "code_postal",
        "ville",
        "pays",
        "date_debut",
    )


def find_shared_addresses(population: Population, run_date: date) -> DataFrame:
    """Find addresses shared by several patients on ``run_date`` and count their family names."""
    residents = with_place(with_current_address(population, run_date)).dropna(
        subset=PLACE_COLUMNS
    )
    resident_counts = (
        residents.withColumn("family", search_form(F.col("nom_naissance")))
        .groupBy(*PLACE_COLUMNS)
        .agg(
            F.count("*").alias("patient_count"),
            F.count_distinct("family").alias("family_count"),
        )
    )
    return resident_counts.filter(F.col("patient_count") > 1)


def compute_address_gaps_and_overlaps(
    population: Population, run_date: date
) -> DataFrame:
    """Count each patient's days with no address and with multiple addresses, up to ``run_date``."""
    periods = population.distinct_addresses.select(
        "ipp", "date_debut", F.least("date_fin", F.lit(run_date)).alias("until")
    ).filter(F.col("date_debut") <= F.col("until"))
    return population.only_published(
        compute_day_coverage(periods, "ipp", "date_debut", "until")
    ).select(
        "ipp",
        F.col("period_count").cast("int").alias("address_count"),
        "first_day",
        "last_day",
        F.col("gap_days").cast("int"),
        F.col("overlap_days").cast("int"),
    )


def count_relocations(population: Population) -> DataFrame:
    """Count moves between consecutive dated addresses by origin town, destination town and year."""
    # Address lines are unique per patient, so these three columns give a deterministic order.
    order_cols = ADDRESS_ORDER[:3]
    addresses = population.distinct_addresses.select(
        "ipp", *order_cols, search_form(F.col("ville")).alias("town")
    )
    addresses = checkpoint(addresses.dropna(subset=["date_debut", "town"]))
    heavy_keys = find_heavy_keys(addresses, ["ipp"])
    with_previous = with_neighbours(
        addresses, "ipp", order_cols, ["town"], F.col("date_debut"), heavy_keys
    )
    moves = with_previous.filter(F.col("previous.town") != F.col("town")).select(
        "ipp",
        F.col("previous.town").alias("from_town"),
        F.col("town").alias("to_town"),
        F.year("date_debut").alias("move_year"),
    )
    return (
        population.only_published(moves, heavy_keys)
        .groupBy("from_town", "to_town", "move_year")
        .agg(
            F.count("*").alias("move_count"),
            F.count_distinct("ipp").alias("patient_count"),
        )
    )


def _age_band(birth_date: Column, run_date: date) -> Column:
    def to_yyyymmdd(date_col: Column) -> Column:
        return F.year(date_col) * 10_000 + F.month(date_col) * 100 + F.day(date_col)

    known_birth_date = F.nullif(birth_date, F.lit(PLACEHOLDER_BIRTH_DATE))
    age = F.floor(
        (to_yyyymmdd(F.lit(run_date)) - to_yyyymmdd(known_birth_date)) / 10_000
    )
    return first_matching_rule(
        {band: age >= min_age for band, min_age in AGE_BANDS.items()}, "unknown"
    )


def count_by_age_and_area(patients: DataFrame, run_date: date) -> DataFrame:
    """Count the living, active patients of a published table by home area, gender and age."""
    home_addresses = F.filter("address", lambda address: address["use"] == "home")
    post_code = F.try_element_at(home_addresses, F.lit(-1))["postalCode"]
    area = F.when(post_code.rlike(r"\A[0-9]{5}\z"), post_code.substr(1, 2)).otherwise(
        "unknown"
    )
    return (
        patients.filter(F.col("active") & F.col("deceasedDateTime").isNull())
        .groupBy(
            area.alias("area"),
            "gender",
            _age_band(F.col("birthDate").cast("date"), run_date).alias("age_band"),
        )
        .agg(
            F.count("*").alias("patient_count"),
            F.count_if(F.array_contains("identifier.use", "old")).alias("merged_count"),
        )
    )
