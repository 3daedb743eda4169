"""Data quality: the quality gate between marts and reports, and audits of events, messages and the lake."""
