"""Structured Streaming jobs: billing cost kept current, and the mailbox landing."""
