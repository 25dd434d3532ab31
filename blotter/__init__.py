"""Spark jobs for analyzing a city's police report, station, census and income data."""
