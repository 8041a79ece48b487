"""Preparing text corpora for language-model training.

Each module holds one operator over DataFrames; ``queries`` applies them to
whole tables with production settings.  Nothing else in the library imports
this subpackage.
"""
