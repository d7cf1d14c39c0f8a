"""Writers of the raw, transformed, archive and findings zones."""
from metaloom.sinks.zones import WriteStats, write_entities, write_findings, write_raw

__all__ = ["WriteStats", "write_entities", "write_findings", "write_raw"]
