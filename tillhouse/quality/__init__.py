"""Data quality and pipeline reports: delivery profiles, cleaning rule impact and failures."""
