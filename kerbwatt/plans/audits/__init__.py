"""Data quality audits: wide fact coverage, star schema keys, failed lookups and raw spellings."""
