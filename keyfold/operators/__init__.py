"""Operators: ordered scans, rolling aggregates, windows, event time, the key table and unions."""
