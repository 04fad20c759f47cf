"""Names and declared schemas of the input tables. Schemas are never inferred from the data."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

# Input tables keyed by the names below.
Tables = Mapping[str, DataFrame]

PATIENTS = "patients"
REGISTRY = "identifiants_ipp"
ADDRESSES = "adresses"
ANSWERS = "opposition_recherche"
CSV_LINES = "lignes_csv"
PATIENT_FEED = "patients_maj"
REGISTRY_FEED = "identifiants_maj"
EXTERNAL_RESOURCES = "ressources_externes"
REVIEWED_PAIRS = "paires_revues"
STREETS = "voies"

# The four extracts of a delivery and their columns, all of which are strings.
EXTRACT_COLUMNS = {
    PATIENTS: (
        "ipp",
        "nom_naissance",
        "nom_usuel",
        "prenoms",
        "date_naissance",
        "sexe",
        "date_deces",
        "date_fin_validite",
    ),
    REGISTRY: ("ipp", "statut", "ipp_principal", "date_modification"),
    ADDRESSES: (
        "ipp",
        "ligne_adresse",
        "code_postal",
        "ville",
        "pays",
        "type_adresse",
        "date_debut",
        "date_fin",
    ),
    ANSWERS: ("ipp", "opposition", "date_recueil"),
}

_EXTRACT_SCHEMAS = {
    name: ", ".join(f"{column} string" for column in columns)
    for name, columns in EXTRACT_COLUMNS.items()
}
_ENVELOPE_FIELDS = "maj_id bigint, emis_le timestamp_ntz, recu_le timestamp_ntz"

SCHEMAS = {
    **_EXTRACT_SCHEMAS,
    CSV_LINES: "ligne_id bigint, fichier string, extrait string, texte string",
    PATIENT_FEED: f"{_ENVELOPE_FIELDS}, {_EXTRACT_SCHEMAS[PATIENTS]}",
    REGISTRY_FEED: f"{_ENVELOPE_FIELDS}, ipp string, statut string, ipp_principal string",
    EXTERNAL_RESOURCES: "ligne_id bigint, emetteur string, texte string",
    REVIEWED_PAIRS: (
        "paire_id bigint, ipp_a string, ipp_b string, date_revue date, meme_personne boolean"
    ),
    STREETS: (
        "voie_id bigint, nom_voie string, code_postal string, commune string, code_commune string"
    ),
}


def date_columns(extract: str) -> list[str]:
    """Return the names of an extract's date columns."""
    return [column for column in EXTRACT_COLUMNS[extract] if column.startswith("date_")]
