"""Lightweight models fitted to the gold fact table."""
