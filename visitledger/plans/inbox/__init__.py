"""Central office processing of the exports submitted by facilities."""

from visitledger.plans.inbox.audit import service_audit
from visitledger.plans.inbox.conform import inbox_conform
from visitledger.plans.inbox.consolidate import inbox_batch_upsert, inbox_consolidate
from visitledger.plans.inbox.drug_entries import inbox_drug_entries
from visitledger.plans.inbox.month_end import month_end_run
from visitledger.plans.inbox.profile import inbox_column_profile, inbox_problem_report
from visitledger.plans.inbox.staging import (
    load_csv_uploads,
    load_workbook_uploads,
    workbook_table_load,
)
from visitledger.plans.inbox.submissions import (
    resubmission_changes,
    script_version_survey,
    submission_completeness,
)

__all__ = [
    "inbox_batch_upsert",
    "inbox_column_profile",
    "inbox_conform",
    "inbox_consolidate",
    "inbox_drug_entries",
    "inbox_problem_report",
    "load_csv_uploads",
    "load_workbook_uploads",
    "month_end_run",
    "resubmission_changes",
    "script_version_survey",
    "service_audit",
    "submission_completeness",
    "workbook_table_load",
]
