"""Operators for preparing training text: sharding, deduplication, filtering, scoring, tokens.

Each module holds one operator with its own general interface. ``queries`` applies them
to a folder of corpus tables. Nothing outside this package imports it.
"""
