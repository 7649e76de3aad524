"""Plans that build, store and deliver the 44-column visit export."""

from visitledger.plans.export.backfill import monthly_export_backfill
from visitledger.plans.export.build import typed_visit_export, visit_export
from visitledger.plans.export.charges import charge_totals, drug_list_json, drug_lists
from visitledger.plans.export.crosswalk import procedure_code_crosswalk
from visitledger.plans.export.diagnoses import condition_visit_flags, diagnosis_summary
from visitledger.plans.export.folders import export_facility_folders
from visitledger.plans.export.handoff import export_handoff_files
from visitledger.plans.export.key_repair import source_key_repair
from visitledger.plans.export.procedures import procedure_rows, procedure_summary
from visitledger.plans.export.refresh import export_late_row_refresh
from visitledger.plans.export.release import deidentified_release
from visitledger.plans.export.visits import eligible_visits, masked_visit_header

__all__ = [
    "charge_totals",
    "condition_visit_flags",
    "deidentified_release",
    "diagnosis_summary",
    "drug_list_json",
    "drug_lists",
    "eligible_visits",
    "export_facility_folders",
    "export_handoff_files",
    "export_late_row_refresh",
    "masked_visit_header",
    "monthly_export_backfill",
    "procedure_code_crosswalk",
    "procedure_rows",
    "procedure_summary",
    "source_key_repair",
    "typed_visit_export",
    "visit_export",
]
