"""Detect patients who are published more than once because the registry never merged their keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardloom.codes import PLACEHOLDER_BIRTH_DATE
from wardloom.functions.dates import format_iso_date
from wardloom.functions.text import search_form
from wardloom.operators.components import connected_components
from wardloom.operators.edit_distance import edit_distance_join
from wardloom.operators.minhash import BAND_WIDTH, NGRAM_SIZE, find_similar_texts
from wardloom.operators.pairs import distinct_pairs, expand_to_key_pairs
from wardloom.operators.reshape import union_by_name
from wardloom.operators.skew import salted_join
from wardloom.plans import identity
from wardloom.plans.population import Population
from wardloom.sources.storage import checkpoint

PAIR_COLUMNS = ("ipp_a", "ipp_b")
MAX_NAME_DISTANCE = 2
MIN_SIMILARITY = 0.7


def known_birth_date() -> Column:
    """Return the birth date of a cleaned record, or null if it is the placeholder date."""
    return F.nullif("date_naissance", F.lit(PLACEHOLDER_BIRTH_DATE))


def _exact_matches(
    value_counts: DataFrame, value_col: str, **score_cols: Column
) -> DataFrame:
    """Return a self-match for each value shared by multiple patients."""
    shared_values = value_counts.filter(F.col("count") > 1).drop("count")
    return shared_values.withColumns({"other": F.col(value_col), **score_cols})


def _name_labels(patients: DataFrame) -> DataFrame:
    """Return ``(ipp, date_naissance, label)`` for patients with a known birth date.

    Each label is the normalized birth name or usual name followed by the first given name.
    """
    names = patients.filter(known_birth_date().isNotNull()).select(
        "ipp",
        "date_naissance",
        search_form(F.col("nom_naissance")).alias("birth"),
        search_form(F.col("nom_usuel")).alias("usual"),
        search_form(F.get("prenoms", 0)).alias("given"),
    )
    full_names = F.array(
        *(F.concat(family, F.lit(" "), "given") for family in ("birth", "usual"))
    )
    label = F.explode(F.array_distinct(full_names)).alias("label")
    return checkpoint(names.select("ipp", "date_naissance", label).dropna())


def match_by_birth_date(
    population: Population, max_distance: int = MAX_NAME_DISTANCE
) -> DataFrame:
    """Find all patient pairs with the same birth date and names within ``max_distance`` edits."""
    labels = _name_labels(population.patients)
    label_counts = checkpoint(labels.groupBy("date_naissance", "label").count())
    matches = union_by_name(
        [
            edit_distance_join(
                label_counts, None, "date_naissance", "label", max_distance
            ),
            _exact_matches(label_counts, "label", distance=F.lit(0)),
        ]
    )
    return (
        expand_to_key_pairs(matches, labels, "ipp", "label", ["date_naissance"])
        .groupBy("ipp_a", "ipp_b", "date_naissance")
        .agg(F.min("distance").alias("distance"))
    )


def find_spanning_pairs(population: Population) -> DataFrame:
    """Return a subset of `match_by_birth_date` pairs ``(ipp_a, ipp_b)`` with the same connectivity.

    The smallest key per birth date and name represents its group, so n duplicates need n - 1 pairs
    instead of n(n - 1)/2. Blank keys do not identify a patient and are excluded.
    """
    join_keys = ["date_naissance", "label"]
    labels = _name_labels(population.patients.filter(F.col("ipp") != ""))
    representatives = checkpoint(
        labels.groupBy(*join_keys).agg(F.min("ipp").alias("stand_in"))
    )
    exact_matches = salted_join(labels, representatives, join_keys)
    fuzzy_matches = (
        edit_distance_join(representatives, None, *join_keys, MAX_NAME_DISTANCE)
        .join(representatives, join_keys)
        .join(
            representatives.toDF("date_naissance", "other", "ipp"),
            ["date_naissance", "other"],
        )
    )
    return distinct_pairs(
        union_by_name([exact_matches, fuzzy_matches]), "ipp", "stand_in"
    ).toDF(*PAIR_COLUMNS)


def find_similar_identities(
    population: Population,
    threshold: float = MIN_SIMILARITY,
    band_width: int = BAND_WIDTH,
) -> DataFrame:
    """Find patient pairs by trigram similarity of their concatenated names and birth date.

    Birth dates need not be equal. Matching is approximate and may miss pairs near the threshold.
    """
    birth_date_text = F.replace(format_iso_date(F.col("date_naissance")), F.lit("-"))
    identities = population.patients.filter(F.col("nom_naissance").isNotNull()).select(
        "ipp",
        F.concat_ws(" ", "nom_naissance", "prenoms", birth_date_text).alias("text"),
    )
    normalized = identities.withColumn("text", search_form(F.col("text")))
    texts = checkpoint(normalized.filter(F.length("text") >= NGRAM_SIZE))
    text_counts = texts.groupBy("text").count()
    matches = union_by_name(
        [
            find_similar_texts(text_counts, "text", threshold, band_width),
            _exact_matches(text_counts, "text", similarity=F.lit(1.0)),
        ]
    )
    return expand_to_key_pairs(matches, texts, "ipp", "text")


def person_clusters(population: Population, reviews: DataFrame) -> DataFrame:
    """Cluster keys linked by merges, manually confirmed matches and `match_by_birth_date` pairs.

    Each key is returned with its cluster's smallest key, size and number of published patients.
    """
    edge_sources = [
        identity.former_keys(population.key_map),
        find_spanning_pairs(population),
        reviews.filter("meme_personne").select(F.trim("ipp_a"), F.trim("ipp_b")),
    ]
    edges = union_by_name(df.toDF("one", "other") for df in edge_sources)
    edges = edges.filter((F.col("one") != "") & (F.col("other") != ""))
    members = connected_components(edges, "one", "other").withColumnRenamed(
        "node", "ipp"
    )
    published = population.patients.select("ipp", F.lit(True).alias("published"))
    members = checkpoint(members.join(published, "ipp", "left"))
    clusters = members.groupBy("component").agg(
        F.min("ipp").alias("cluster_ipp"),
        F.count("*").alias("key_count"),
        F.count("published").alias("published_count"),
    )
    return salted_join(members.drop("published"), clusters, ["component"]).drop(
        "component"
    )
