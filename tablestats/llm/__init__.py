"""Operators for preparing language-model training data, and the jobs that apply them.

Each module holds one operator; ``jobs`` applies them to the tables of a data folder.
"""
