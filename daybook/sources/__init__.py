"""Readers for the feed service's tables and for the raw zone."""
