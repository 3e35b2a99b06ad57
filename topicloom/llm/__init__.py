"""Operators that prepare large text collections for language-model training.

Each module holds one operator; ``jobs`` applies them to a folder of tables.
Nothing outside this subpackage imports it.
"""
