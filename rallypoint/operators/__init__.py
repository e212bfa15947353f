"""Reusable DataFrame operators: cleaning, profiling, join audits and distributed ranking."""
