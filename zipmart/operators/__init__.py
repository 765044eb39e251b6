"""Reusable DataFrame operators: key gates, modes, dense IDs, rankings, profiles and checks."""
