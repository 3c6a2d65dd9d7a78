"""Operators that prepare text, web, chat and vector data for training language models."""
