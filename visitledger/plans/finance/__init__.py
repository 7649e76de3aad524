"""Reports on visit costs, payers and billing anomalies."""

from visitledger.plans.finance.costs import item_cost_history
from visitledger.plans.finance.payers import (
    coverage_charge_totals,
    out_of_area_settlement,
)
from visitledger.plans.finance.prices import (
    approx_visit_price_quantiles,
    casemix_price_index,
    patient_spend_deciles,
    visit_price_outliers,
)
from visitledger.plans.finance.reconciliation import (
    charge_reconciliation,
    repeated_charge_lines,
)

__all__ = [
    "approx_visit_price_quantiles",
    "casemix_price_index",
    "charge_reconciliation",
    "coverage_charge_totals",
    "item_cost_history",
    "out_of_area_settlement",
    "patient_spend_deciles",
    "repeated_charge_lines",
    "visit_price_outliers",
]
