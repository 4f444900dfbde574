"""Models trained on the snapshot history to support proactive rebalancing."""
