"""Preparation of training text: duplicates, languages, quality, toxicity, tokens, shards.

Each module holds one operator.  Nothing outside this subpackage imports it.
"""
