"""Preparing text corpora for training: quality, toxicity, duplicates, licences, packing.

Each module holds one operator on DataFrames and the job that applies it to
an extract.  Nothing else in carebook imports this package.
"""
