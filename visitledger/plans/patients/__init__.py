"""Longitudinal and cross-facility patient analyses."""

from visitledger.plans.patients.comorbidity import comorbidity_pairs
from visitledger.plans.patients.diabetes import (
    countable_diabetes_followups,
    diabetes_cohort_retention,
    diabetes_registry,
)
from visitledger.plans.patients.identity import (
    approx_people_served,
    patient_identity_clusters,
    same_day_double_visits,
)
from visitledger.plans.patients.timelines import (
    care_episodes,
    early_revisits,
    last_known_diagnosis,
)

__all__ = [
    "approx_people_served",
    "care_episodes",
    "comorbidity_pairs",
    "countable_diabetes_followups",
    "diabetes_cohort_retention",
    "diabetes_registry",
    "early_revisits",
    "last_known_diagnosis",
    "patient_identity_clusters",
    "same_day_double_visits",
]
