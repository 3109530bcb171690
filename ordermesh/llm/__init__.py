"""Operators that prepare text for language-model training.

Each module holds one operator that works on any table with an id and a text column;
``jobs`` applies them to a delivery folder with production parameters.
"""
