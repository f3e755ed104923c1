"""Readers and ingest jobs for timetable feeds, weather files and census payloads."""
