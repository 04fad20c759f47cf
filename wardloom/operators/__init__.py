"""Generic DataFrame operators with no patient-specific logic; all column names are parameters."""
