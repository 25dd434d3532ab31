"""Training corpus preparation: filtering, deduplication, mixing, sharding and encoding."""
