"""Text corpus preparation for language-model training: filtering, deduplication, scanning, tokenising and packing.

Each operator reads only the specified columns, so other column names cannot conflict. Unless documented otherwise,
null text is treated as empty, rows with a null id are dropped, rows with the same id are assumed to be duplicates,
and empty input produces an empty result. Texts are never truncated.
"""
