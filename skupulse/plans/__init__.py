"""Jobs that run operators end to end: reports, stored stages, exports and
incremental updates."""
