"""License detection using phrase matching and an exact set-similarity join against notice templates."""

from asset_triage.llm.licenses.scan import scan_licenses
from asset_triage.llm.licenses.templates import PHRASES, TEMPLATES, Notice

__all__ = ["PHRASES", "TEMPLATES", "Notice", "scan_licenses"]
