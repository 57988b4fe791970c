"""Operators that turn a crawl into training text for language models."""
