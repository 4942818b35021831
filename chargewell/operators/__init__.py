"""Reusable DataFrame operators: sample sessions, ids, lookups, radius joins,
statistics and table contracts."""
