"""Data quality audits for unparseable values, referential integrity, sales anomalies and feed health."""
