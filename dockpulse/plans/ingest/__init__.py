"""Ingestion of landed feed files into the raw, staging and curated zones, and feed audits."""
