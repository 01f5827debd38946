"""Readers and writers for raw feeds, CSV deliveries, warehouse tables and text dumps."""
