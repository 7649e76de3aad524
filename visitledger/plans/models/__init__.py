"""Machine learning models for clinical coders, auditors and planners."""

from visitledger.plans.models.complaints import complaint_diagnosis_model
from visitledger.plans.models.diabetes import uncoded_diabetes_model
from visitledger.plans.models.prices import visit_price_model
from visitledger.plans.models.segments import patient_segments
from visitledger.plans.models.volume import visit_volume_forecast

__all__ = [
    "complaint_diagnosis_model",
    "patient_segments",
    "uncoded_diabetes_model",
    "visit_price_model",
    "visit_volume_forecast",
]
