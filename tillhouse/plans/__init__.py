"""Jobs that write data: bronze, silver, validation, gold and table maintenance."""

from tillhouse.plans.bronze import run_bronze
from tillhouse.plans.chain import (
    backfill_gold,
    catch_up,
    refresh_gold,
    run_chain,
    run_chains,
)
from tillhouse.plans.compaction import compact_silver
from tillhouse.plans.history import run_history
from tillhouse.plans.proposals import run_proposal
from tillhouse.plans.reporting import REPORTS, run_report
from tillhouse.plans.silver import (
    backfill_silver,
    read_silver,
    run_quarantine,
    run_silver,
)
from tillhouse.plans.star import run_star
from tillhouse.plans.validation import run_mart_validation, run_validation

__all__ = [
    "REPORTS",
    "backfill_gold",
    "backfill_silver",
    "catch_up",
    "compact_silver",
    "read_silver",
    "refresh_gold",
    "run_bronze",
    "run_chain",
    "run_chains",
    "run_history",
    "run_mart_validation",
    "run_proposal",
    "run_quarantine",
    "run_report",
    "run_silver",
    "run_star",
    "run_validation",
]
