"""Readers that turn landed files, service replies and pages into typed rows."""
