"""Sketch-based approximate aggregates: a single scan, fixed memory per group and a documented error."""
