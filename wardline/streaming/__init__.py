"""Structured Streaming jobs over the live encounter and prescription feeds."""
