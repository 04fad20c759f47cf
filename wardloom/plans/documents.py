"""Build FHIR R4 Patient, Consent and Bundle resources from consolidated patients."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardloom import codes
from wardloom.functions import fhir
from wardloom.functions.conditions import first_matching_rule
from wardloom.functions.dates import format_iso_date
from wardloom.operators.skew import task_count

# Standard (system, code) codings for the required Consent elements.
CONSENT_SCOPE = ("http://terminology.hl7.org/CodeSystem/consentscope", "research")
CONSENT_CATEGORY = ("http://loinc.org", "59284-0")
CONSENT_POLICY = ("http://terminology.hl7.org/CodeSystem/v3-ActCode", "OPTOUT")

_BUNDLES_PER_SHARD = 8
_NARROW_ROWS_PER_ENTRY = 16


@dataclass(frozen=True)
class Uris:
    """A facility's URIs for its patient identifier system and research objection extension."""

    identifier_system: str = codes.IDENTIFIER_SYSTEM
    extension_url: str = codes.OBJECTION_EXTENSION_URL


DEFAULT_URIS = Uris()


def patient_members(run_date: date, uris: Uris = DEFAULT_URIS) -> dict[str, Column]:
    """Return the Patient elements, in order, as column expressions over a consolidated record.

    A record is active until its validity end date (exclusive). Death does not deactivate it.
    """
    valid_until = F.col("date_fin_validite")
    return {
        "resourceType": F.lit("Patient"),
        "id": F.col("ipp"),
        "identifier": fhir.identifiers(
            F.col("ipp"), F.col("ipp_anciens"), uris.identifier_system
        ),
        "active": F.coalesce(valid_until > F.lit(run_date), F.lit(True)),
        "name": fhir.human_names(
            F.col("nom_naissance"), F.col("nom_usuel"), F.col("prenoms")
        ),
        "gender": F.col("sexe"),
        "birthDate": format_iso_date(F.col("date_naissance")),
        "deceasedDateTime": format_iso_date(F.col("date_deces")),
        "address": F.coalesce(F.transform("adresses", fhir.postal_address), F.array()),
        "extension": fhir.boolean_extension(uris.extension_url, F.col("opposition")),
    }


def build_patient_table(
    consolidated: DataFrame, run_date: date, uris: Uris = DEFAULT_URIS
) -> DataFrame:
    """Return one row per Patient with ``ipp`` and the `patient_members` as nested columns."""
    members = patient_members(run_date, uris)
    return consolidated.select(
        "ipp", *(value.alias(name) for name, value in members.items())
    )


def _resource_struct(patients: DataFrame) -> Column:
    return F.struct(*(name for name in patients.columns if name != "ipp"))


def to_fhir_json(patients: DataFrame) -> DataFrame:
    """Serialize `build_patient_table` rows to ``(ipp, fhir_json)``.

    Empty arrays and objects are preserved.
    """
    return patients.select(
        "ipp", fhir.to_json(_resource_struct(patients)).alias("fhir_json")
    )


def with_patient_ids(lines: DataFrame) -> DataFrame:
    """Prepend an ``ipp`` column with the ID of each stored ``fhir_json`` line.

    The ID is missing only when an empty key was pruned, so it defaults to an empty string.
    """
    key = F.coalesce(F.get_json_object("fhir_json", "$.id"), F.lit(""))
    return lines.select(key.alias("ipp"), "*")


def pruned(patients: DataFrame) -> DataFrame:
    """Like `to_fhir_json`, but remove the empty values FHIR forbids and flag the affected rows."""
    resource = _resource_struct(patients)
    pruned_resource = fhir.prune_empty_values(resource, patients.drop("ipp").schema)
    json_df = patients.select(
        "ipp",
        fhir.to_json(pruned_resource).alias("fhir_json"),
        fhir.to_json(resource).alias("full"),
    )
    return json_df.select(
        "ipp", "fhir_json", (F.col("fhir_json") != F.col("full")).alias("pruned")
    )


def diff_documents(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the documents created, updated or removed between two ``(ipp, fhir_json)`` snapshots.

    The old documents are reduced to SHA-256 digests before the shuffle.
    """
    digest = F.unhex(F.sha2("fhir_json", 256))
    old_digests = old.select("ipp", digest.alias("digest"))
    change = first_matching_rule(
        {
            "created": F.col("digest").isNull(),
            "removed": F.col("fhir_json").isNull(),
            "updated": digest != F.col("digest"),
        }
    )
    diff = new.join(old_digests, "ipp", "full").select(
        "ipp", change.alias("change"), "fhir_json"
    )
    return diff.filter(F.col("change").isNotNull())


def build_replaced_patients(
    successors: DataFrame, uris: Uris = DEFAULT_URIS
) -> DataFrame:
    """Build an inactive Patient, as ``fhir_json``, linking each ``ipp`` to its ``replaced_by``."""
    successor = fhir.element(reference=fhir.patient_reference(F.col("replaced_by")))
    former_key = fhir.element(
        use="old", system=uris.identifier_system, value=F.col("ipp")
    )
    stub = fhir.element(
        resourceType="Patient",
        id=F.col("ipp"),
        identifier=F.array(former_key),
        active=F.lit(False),
        link=F.array(fhir.element(other=successor, type="replaced-by")),
    )
    return successors.select(fhir.to_json(stub).alias("fhir_json"))


def _codeable_concept(coding: tuple[str, str]) -> Column:
    system, code = coding
    return fhir.element(coding=F.array(fhir.element(system=system, code=code)))


def build_consents(answers: DataFrame) -> DataFrame:
    """Build a Consent, as ``consent_json``, for each current answer with a known decision."""
    consent = fhir.element(
        resourceType="Consent",
        id=F.sha2("ipp", 256),
        status="active",
        scope=_codeable_concept(CONSENT_SCOPE),
        category=F.array(_codeable_concept(CONSENT_CATEGORY)),
        patient=fhir.element(reference=fhir.patient_reference(F.col("ipp"))),
        dateTime=format_iso_date(F.col("date_recueil")),
        policyRule=_codeable_concept(CONSENT_POLICY),
        provision=fhir.element(
            type=F.when(F.col("opposition"), "deny").otherwise("permit")
        ),
    )
    valid_answers = answers.filter(F.col("opposition").isNotNull())
    return valid_answers.select(fhir.to_json(consent).alias("consent_json"))


def summarize_consents(lines: DataFrame) -> DataFrame:
    """Return each stored ``consent_json`` line with its parsed patient, decision and date."""
    schema = "patient struct<reference:string>, provision struct<type:string>, dateTime string"
    return lines.withColumn("consent", F.from_json("consent_json", schema)).select(
        F.col("consent.patient.reference").alias("patient_reference"),
        F.col("consent.provision.type").alias("provision_type"),
        F.col("consent.dateTime").alias("date_time"),
        "consent_json",
    )


def build_bundles(patients: DataFrame, max_entries: int) -> DataFrame:
    """Batch `build_patient_table` rows into transaction Bundles of PUT requests (``bundle_json``).

    Patients are hash-partitioned into shards of a few bundles each and numbered within each shard.
    This deterministically fills all but the last bundle of a shard without a global sort. Entries
    are serialized to JSON first, which is more compact to shuffle and sort than nested rows.
    """
    if max_entries < 1:
        raise ValueError("a bundle must hold at least one entry")
    # The count reads only keys, because Spark eliminates joins whose columns are unused.
    patient_count = patients.count()
    num_shards = max(1, patient_count // (max_entries * _BUNDLES_PER_SHARD))
    request = fhir.element(method="PUT", url=fhir.patient_reference(F.col("ipp")))
    entries = patients.select(
        "ipp",
        F.pmod(F.xxhash64("ipp"), F.lit(num_shards)).alias("shard"),
        fhir.to_json(
            fhir.element(resource=_resource_struct(patients), request=request)
        ).alias("entry"),
    ).repartition(task_count(patients, patient_count * _NARROW_ROWS_PER_ENTRY), "shard")
    row_index = F.row_number().over(Window.partitionBy("shard").orderBy("ipp")) - 1
    batches = (
        entries.withColumn("part", F.floor(row_index / max_entries))
        .groupBy("shard", "part")
        .agg(F.sort_array(F.collect_list(F.struct("ipp", "entry"))).alias("members"))
    )
    bundle = fhir.element(
        resourceType="Bundle",
        id=F.sha2(F.to_json(F.col("members.ipp")), 256),
        type="transaction",
    )
    prefix = F.rtrim(fhir.to_json(bundle), F.lit("}"))
    line = F.concat(
        prefix, F.lit(',"entry":['), F.array_join("members.entry", ","), F.lit("]}")
    )
    return batches.select(line.alias("bundle_json"))


def explode_bundle_entries(lines: DataFrame) -> DataFrame:
    """Explode stored ``bundle_json`` into a row per entry with its patient, bundle and request."""
    entry_schema = (
        "struct<resource:struct<id:string>, request:struct<method:string, url:string>>"
    )
    parsed = lines.select(
        F.from_json("bundle_json", f"id string, entry array<{entry_schema}>").alias("b")
    )
    return parsed.select("b.id", F.inline("b.entry")).select(
        F.col("resource.id").alias("ipp"),
        F.col("id").alias("bundle_id"),
        F.col("request.method").alias("request_method"),
        F.col("request.url").alias("request_url"),
    )
