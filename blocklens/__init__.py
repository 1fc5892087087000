"""Neighbourhood income and adversity statistics from census tables, on Apache Spark."""

from blocklens.config import DEFAULT_MODEL, Model, Scoring

__all__ = ["DEFAULT_MODEL", "Model", "Scoring"]
