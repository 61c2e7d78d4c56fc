"""Text corpus preparation for language model training: filtering, deduplication, encoding and sharding.

Operators that score or flag rows preserve every input row and column, and append their own columns. An appended column
overwrites any input column of the same name; no other column names are reserved.
"""
