"""Code mappings and constants for the hospital extracts and the output documents."""

from datetime import date

# Date formats used by the source systems. Year-last formats are always day-first.
DATE_FORMATS = ("yyyy-MM-dd", "dd/MM/yyyy", "dd-MM-yyyy", "yyyy/MM/dd")

# Lowercase source values of the coded columns, keyed by canonical value.
SEX_SPELLINGS = {
    "male": ("m", "1", "homme", "male"),
    "female": ("f", "2", "femme", "female"),
}
OBJECTION_SPELLINGS = {
    True: ("o", "oui", "true", "1", "oppose"),
    False: ("n", "non", "false", "0"),
}
ADDRESS_USE_SPELLINGS = {
    "home": ("actuelle", "domicile"),
    "old": ("ancienne",),
}
UNKNOWN_SEX = "unknown"

# Street types and their abbreviations, normalized for search.
STREET_TYPE_SPELLINGS = {
    "rue": ("r",),
    "avenue": ("av",),
    "boulevard": ("bd",),
    "allee": ("all",),
    "impasse": ("imp",),
    "chemin": ("ch",),
    "place": ("pl",),
    "route": ("rte",),
}

# The two registry statuses used in identity resolution.
ACTIVE = "ACTIF"
RETIRED = "DEPRECIE"

# Reasons in the basic rejects table. Downstream consumers match on these exact strings.
ORPHAN_KEY_REASON = "IPP deprecie sans IPP principal"
UNKNOWN_KEY_REASON = "opposition sur IPP inconnu du referentiel"

# Placeholder entered at admission when the birth date is unknown.
PLACEHOLDER_BIRTH_DATE = date(1900, 1, 1)

# Default URIs for the patient identifier system and the research objection extension.
IDENTIFIER_SYSTEM = "urn:example:ipp"
OBJECTION_EXTENSION_URL = "urn:example:opposition-recherche"
