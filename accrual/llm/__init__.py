"""Operators that prepare training text: filtering, deduplication, mixing, sharding, tokenizing.

Every operator takes DataFrames and returns DataFrames. ``queries`` applies
each to the tables of one folder.
"""
