"""Preparation of text corpora for language-model training.

Each module holds one operator: it takes DataFrames and plain parameters and
returns a DataFrame. ``queries`` applies the operators to the tables of a data
folder. Nothing outside this subpackage imports it.
"""
