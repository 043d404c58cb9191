"""Readers for stored tables, CSV exports, manifests and the log stream."""
