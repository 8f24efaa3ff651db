"""Structured Streaming jobs that keep measures current as fact lines land."""
