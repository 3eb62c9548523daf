"""Tillhouse: a retail lakehouse on PySpark, from CSV ingestion to validated data marts."""

from tillhouse.config import CleaningRules, Constraint, LakeConfig
from tillhouse.errors import ConfigError, QualityGateError, TillhouseError

__all__ = [
    "CleaningRules",
    "ConfigError",
    "Constraint",
    "LakeConfig",
    "QualityGateError",
    "TillhouseError",
]
