"""Ingestion jobs: CSV deliveries, labels, the train/validation split and subsequent reports."""
