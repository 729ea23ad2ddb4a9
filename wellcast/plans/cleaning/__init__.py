"""Placeholder cleaning and feature derivation."""
