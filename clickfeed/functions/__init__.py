"""Column expressions that encode the parsing rules of the clickstream and the feeds.

Every function maps Columns to a Column using built-in Spark expressions only, so
they stay inside whole-stage code generation and work in batch and streaming plans.
"""
