"""Feature encoding, imputation and scaling."""
