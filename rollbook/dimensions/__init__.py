"""Dimension loads: versioned organizations and people, coded dimensions, and the calendar."""
