"""Runtime utilities for session configuration, file system access and shared scratch storage."""
