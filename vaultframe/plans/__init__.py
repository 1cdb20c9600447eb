"""Staging, the dependency-ordered build, loads, reports and feed-level queries."""
