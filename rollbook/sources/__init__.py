"""File I/O for staging tables, the warehouse, exports and the run log."""
