"""Text corpus preparation for LLM training: extraction, filtering, deduplication, redaction and packing.

Operators take and return DataFrames. Documents have a bigint ``doc_id`` and a ``text`` column. Unless documented
otherwise, null text is treated as empty, text is never truncated, every input row gets its own result even if it
is a duplicate or has a null id, and empty input produces empty output. Operators named ``with_...``
preserve the input columns, overwriting any that share a name with an output column.
"""
