"""Data quality, governance and retail analytics for an online shop, on Apache Spark."""

from siftmill.plans.warehouse import Warehouse
from siftmill.quality.chain import RuleChain, apply_alone
from siftmill.quality.rules import Check, Rule
from siftmill.schema import TableSpec
from siftmill.session import build_session
from siftmill.snapshot import Snapshot

__version__ = "0.1.0"

__all__ = [
    "Check",
    "Rule",
    "RuleChain",
    "Snapshot",
    "TableSpec",
    "Warehouse",
    "apply_alone",
    "build_session",
]
