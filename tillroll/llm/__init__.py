"""Preparing text for language-model training, one operator per module.

Every operator takes and returns DataFrames with the columns it documents;
``queries`` applies them to a data folder. Nothing else in the library imports
this package.
"""
