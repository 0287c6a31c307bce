"""Operators that turn a text corpus into training data for language models.

Each module holds one operator with its own general interface; ``queries``
applies them to whole tables. Nothing outside this subpackage imports it.
"""
