"""Outpatient visit exports, central consolidation and service audits on Apache Spark."""

__version__ = "0.1.0"
