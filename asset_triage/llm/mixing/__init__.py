"""Mix overlapping sources to target weights."""

from asset_triage.llm.mixing.selection import Mix, cyclic_weights, mix_sources

__all__ = ["Mix", "cyclic_weights", "mix_sources"]
