"""Scans and sinks: typed table reads, sharded reads, exports and period writes."""
