"""Column expressions: dates and periods, text normalization, CSV field parsing."""
