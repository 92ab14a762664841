"""Text corpus preprocessing for LLM training. The rest of the library does not import this package.

Operators take a DataFrame with ``doc_id`` and ``text`` columns. Unless documented otherwise, they
return every input row with output columns appended. Output columns overwrite input columns of
the same name, and all other columns pass through unchanged. Null text is treated as empty, and
empty input produces empty output. Text is never truncated. Offsets are zero-based code point
indices, and end offsets are exclusive.
"""
