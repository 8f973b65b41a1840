"""Data quality audits for source documents and loaded warehouse tables."""
