"""Operators that prepare training text for language models.

Each module holds one operator with its own interface; ``queries`` applies them to the
corpus tables (``documents``, ``pages``, ``benchmark``, ``labels``, ``conversations``).
"""
