"""Readers and writers for delivered files, warehouse tables, the quarantine and external databases."""
