"""Readers and writers: landed inputs, payload parsing, CSV import and export, and warehouse tables."""
