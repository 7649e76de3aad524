"""Structured Streaming jobs that incrementally update stored tables as rows arrive."""

from visitledger.streaming.daily_visits import stream_daily_visits
from visitledger.streaming.diabetes_cases import stream_diabetes_cases
from visitledger.streaming.drug_spend import stream_drug_spend
from visitledger.streaming.inbox import stream_inbox_consolidate
from visitledger.streaming.uncoded_visits import stream_uncoded_visit_alerts
from visitledger.streaming.visit_charges import stream_visit_charges

__all__ = [
    "stream_daily_visits",
    "stream_diabetes_cases",
    "stream_drug_spend",
    "stream_inbox_consolidate",
    "stream_uncoded_visit_alerts",
    "stream_visit_charges",
]
