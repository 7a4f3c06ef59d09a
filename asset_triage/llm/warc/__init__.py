"""Web archives with payload deduplication and a two-level capture index."""

from asset_triage.llm.warc.archive import Archive, write_archive
from asset_triage.llm.warc.index import url_key

__all__ = ["Archive", "url_key", "write_archive"]
