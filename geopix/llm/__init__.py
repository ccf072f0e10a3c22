"""Operators that prepare document and conversation tables for language-model training.

Nothing else in the library imports this subpackage.  Each module holds one
operator; ``jobs`` applies them to the tables of a folder.
"""
