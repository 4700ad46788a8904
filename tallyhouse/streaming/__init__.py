"""Structured Streaming jobs over file sources. Each resumes from its checkpoint without data loss or duplicates."""
