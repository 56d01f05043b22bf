"""Structured Streaming jobs. Their results do not depend on arrival order, micro-batch size or restarts."""
