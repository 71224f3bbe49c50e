"""Prepare text corpora for language-model training: filter, deduplicate, decontaminate, format and pack.

Operators that add columns preserve every input row, including duplicates. An input column with the same name as an
added column is overwritten; all other columns pass through unchanged.
"""
