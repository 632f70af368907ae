"""Operators for preparing language-model training data on Spark.

Tokenising, deduplicating, decontaminating, scoring and archiving text. Each
module holds one operator over DataFrames; ``queries`` applies them to whole tables.
"""
