"""Readers and writers: project tables, staged JSON files, captured pages, report files."""
