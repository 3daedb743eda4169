"""Structured Streaming jobs. Each stores its checkpoint next to its output and resumes from it on restart."""
