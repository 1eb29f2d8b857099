"""Operators for preparing language-model training corpora.

Each module holds one operator; ``queries`` applies them to whole tables.
"""
