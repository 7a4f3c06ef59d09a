"""Near-duplicate detection using SimHash, with bit-sliced fingerprint comparison."""

from asset_triage.llm.simhash.fingerprints import simhash
from asset_triage.llm.simhash.groups import drop_near_duplicates, group_near_duplicates
from asset_triage.llm.simhash.search import group_fingerprints

__all__ = [
    "drop_near_duplicates",
    "group_fingerprints",
    "group_near_duplicates",
    "simhash",
]
