"""Data quality checks for data loss, inflated totals and privacy leaks in the export."""

from visitledger.plans.quality.coding import (
    audit_visit_sample,
    diagnosis_coding_audit,
    procedure_code_sources,
)
from visitledger.plans.quality.keys import (
    dropped_visits,
    facility_code_check,
    repeated_key_report,
    unmatched_codes,
)
from visitledger.plans.quality.privacy import citizen_id_leaks, reidentification_risk
from visitledger.plans.quality.timeliness import detail_link_audit, load_delay_report

__all__ = [
    "audit_visit_sample",
    "citizen_id_leaks",
    "detail_link_audit",
    "diagnosis_coding_audit",
    "dropped_visits",
    "facility_code_check",
    "load_delay_report",
    "procedure_code_sources",
    "reidentification_risk",
    "repeated_key_report",
    "unmatched_codes",
]
