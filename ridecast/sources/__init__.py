"""Readers and writers for raw feeds, landing zone CSV files, JSON payloads and warehouse tables."""
