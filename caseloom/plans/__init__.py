"""Jobs that stage, load and enrich the warehouse tables."""
