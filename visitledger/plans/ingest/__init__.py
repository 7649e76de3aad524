"""Ingest the facilities' source tables into the central store."""

from visitledger.plans.ingest.history import visit_version_history
from visitledger.plans.ingest.load import source_load

__all__ = [
    "source_load",
    "visit_version_history",
]
