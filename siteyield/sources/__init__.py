"""Data sources: the warehouse tables and the web analytics service."""
