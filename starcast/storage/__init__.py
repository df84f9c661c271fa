"""Storage for versioned tables, incremental batch tables, JSON files and scratch data."""
