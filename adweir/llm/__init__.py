"""Prepare text corpora for training language models.

The rest of the library doesn't depend on this package.
"""
