"""Spark ML models over claims and patients."""
