"""Readers and writers for extracts, manifests, caches, topics and stored tables."""
