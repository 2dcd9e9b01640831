"""Preparing text for language-model training: cleaning, de-duplication, tokens and search.

Each module holds one DataFrame operator with its own interface; ``queries``
applies them to stored tables.
"""
