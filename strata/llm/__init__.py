"""Operators that prepare text for training language models.

Each module holds one operator on Spark DataFrames: near-duplicate search, quality and toxicity
filters, language-model scores, source mixing, packing and chat formatting. Operators read only
the columns they are told to read, so any further columns, whatever their names, do no harm.
"""
