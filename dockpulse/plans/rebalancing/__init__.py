"""Rebalancing plans and truck workloads for critical stations."""
