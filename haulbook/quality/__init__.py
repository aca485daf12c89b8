"""Data quality jobs that report rejected records, missing data and anomalies."""
