"""Drug catalogues, prices and prescribing patterns."""

from visitledger.plans.drugs.names import drug_name_groups
from visitledger.plans.drugs.patterns import (
    approx_common_regimens,
    diagnosis_drug_lift,
    frequent_drug_sets,
)
from visitledger.plans.drugs.prescribing import polypharmacy_days, prescriber_mismatch
from visitledger.plans.drugs.stock import drug_abc_classes, drug_price_variance

__all__ = [
    "approx_common_regimens",
    "diagnosis_drug_lift",
    "drug_abc_classes",
    "drug_name_groups",
    "drug_price_variance",
    "frequent_drug_sets",
    "polypharmacy_days",
    "prescriber_mismatch",
]
