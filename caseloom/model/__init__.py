"""Source document schemas and their mappings to warehouse tables."""
