"""Repair incomplete addresses in a property register from an address authority, on Spark."""
