"""Declared source schemas, typed reads and sinks."""

from riskweave.sources.schemas import KEYS, SCHEMAS, SOURCE_TABLES
from riskweave.sources.reader import Sources, load_sources, read_source

__all__ = ["KEYS", "SCHEMAS", "SOURCE_TABLES", "Sources", "load_sources", "read_source"]
