"""Consolidate raw patient extracts into one FHIR R4 Patient resource per person using Spark."""

__version__ = "0.1.0"
