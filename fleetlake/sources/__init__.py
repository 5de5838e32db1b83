"""Readers and writers for the landing folder, lake, warehouse tables and exports."""
