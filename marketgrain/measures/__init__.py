"""Sixteen named business measures that can be grouped and filtered by any model attributes."""
