"""DataFrame transformations for patient data. Jobs handle reading and writing."""
