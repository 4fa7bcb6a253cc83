"""Operators that prepare web pages, texts and vectors as training data for language models.

Nothing else in the library depends on this package. :mod:`celltide.llm.queries` runs the
operators on a folder of Parquet tables.

The operators select only the columns they need, so extra input columns cannot cause name
collisions. Unless documented otherwise, null text is treated as an empty string, invalid UTF-8
bytes are replaced with U+FFFD, duplicate input rows each produce their own result, and empty
input produces empty output.
"""
