"""Preparation of text corpora for language-model training.

Each module holds one operator on document tables; ``queries`` applies
them to the tables of a folder with production parameters.
"""
