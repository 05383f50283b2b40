"""Readers and writers for landed tables, CSV hand-off files and warehouse tables."""
