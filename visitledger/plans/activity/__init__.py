"""Service volumes per facility, provider and diagnosis."""

from visitledger.plans.activity.diagnoses import top_diagnoses, weekly_diagnosis_signals
from visitledger.plans.activity.facilities import (
    daily_visit_trend,
    facility_month_scorecard,
)
from visitledger.plans.activity.providers import (
    dental_service_report,
    provider_workload,
)

__all__ = [
    "daily_visit_trend",
    "dental_service_report",
    "facility_month_scorecard",
    "provider_workload",
    "top_diagnoses",
    "weekly_diagnosis_signals",
]
