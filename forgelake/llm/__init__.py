"""Text corpus preparation for language-model training: filtering, deduplication, mixing, formatting and encoding.

Operators that annotate rows return the row id and their own output columns. Operators that filter rows preserve all
input columns. In both cases, extra input columns may have any name. Null text is treated as empty, and offsets are
zero-based, end-exclusive and measured in code points.
"""
