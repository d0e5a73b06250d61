"""Operators that turn a crawl into training data: filtering, deduplication, extraction, tagging and tokenising."""
