"""Persisted tables that are updated incrementally from feed deliveries."""
