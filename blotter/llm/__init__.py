"""Operators that turn a raw text corpus into training data for language models.

Every operator takes a DataFrame and returns one row per input row. Results are added as columns,
overwriting input columns of the same name; all other columns pass through regardless of their
names. Empty input produces empty output. Operators that compare documents scan their input more
than once, so it should be a materialized table.
"""
