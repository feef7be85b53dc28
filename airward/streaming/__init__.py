"""Structured Streaming jobs, all of which can be stopped and resumed at any point."""
