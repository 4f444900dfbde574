"""Analyses of the snapshot history: critical episodes, bike flows and occupancy patterns."""
