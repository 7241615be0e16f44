"""Readers and writers: document tables, JSON text, processed-zone CSV, snapshots, the warehouse."""
