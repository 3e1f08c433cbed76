"""Data migration from a legacy warehouse and exports to other systems."""
