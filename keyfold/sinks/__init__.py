"""Sinks: text and CSV files, topic messages, per-task writers and per-record callbacks."""
