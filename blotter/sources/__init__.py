"""Readers and writers for staged tables and raw data deliveries."""
