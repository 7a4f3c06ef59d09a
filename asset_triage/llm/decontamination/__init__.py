"""Find and remove benchmark passages in training texts using a generalised suffix automaton of the test items."""

from asset_triage.llm.decontamination.items import leaks_by_item, unleaked_items
from asset_triage.llm.decontamination.scan import (
    Limits,
    decontaminate,
    find_contamination,
)

__all__ = [
    "Limits",
    "decontaminate",
    "find_contamination",
    "leaks_by_item",
    "unleaked_items",
]
