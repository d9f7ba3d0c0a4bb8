"""Structured Streaming jobs over the claim event feed and delivered claim files."""
