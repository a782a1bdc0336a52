"""Structured Streaming jobs over the warehouse's weekly loads."""
