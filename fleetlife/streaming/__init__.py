"""Structured Streaming jobs that incrementally update tables from incoming lines and messages.

Late data is always accepted, so there are no watermarks. Results do not depend on arrival order or
micro-batch boundaries, and every job resumes from its checkpoint without data loss or duplicates.
"""
