"""Load curated polls into the three warehouse tables."""
