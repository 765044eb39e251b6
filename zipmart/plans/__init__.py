"""Warehouse jobs composed from the operators: dimensions, fact, analytics, profiles and refreshes."""
