"""Operators that prepare text for language-model training.

Each module holds one operator over tables of documents, conversations or
web pages; `jobs` applies them to whole tables. Nothing else in the library
imports this subpackage.
"""
