"""Operators that turn raw pages, documents and chats into training data for language models.

Nothing else in the library imports this package.
"""
