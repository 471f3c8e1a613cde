"""Preparing text for language-model training: sharding, filters, duplicates, packing and scans.

Each module holds one operator over DataFrames and, where it has one, the
named job that applies it to a folder of Parquet tables.
"""
