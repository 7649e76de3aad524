"""Deterministic variants of the jobs that timestamp their rows, using a fixed timestamp.

Their output depends only on the input tables, so it can be compared across jobs and against the SQL
statements, which use the same timestamp.
"""

from collections.abc import Callable
from functools import partial, update_wrapper

from pyspark.sql import DataFrame

from visitledger.plans import export, inbox
from visitledger.plans.export.layout import FIXED_STAMP


def _with_fixed_stamp(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    return update_wrapper(partial(job, stamp=FIXED_STAMP), job)


visit_export = _with_fixed_stamp(export.visit_export)
export_facility_folders = _with_fixed_stamp(export.export_facility_folders)
export_handoff_files = _with_fixed_stamp(export.export_handoff_files)
export_late_row_refresh = _with_fixed_stamp(export.export_late_row_refresh)
monthly_export_backfill = _with_fixed_stamp(export.monthly_export_backfill)
month_end_run = _with_fixed_stamp(inbox.month_end_run)
