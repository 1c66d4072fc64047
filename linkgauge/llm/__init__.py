"""Text corpus preparation for language-model training: filter, deduplicate, tokenise and pack.

Every operator takes a table with ``doc_id`` and ``text``. It reads no other column, so other
columns may have any name and any value. Null text is treated as empty, texts are never truncated,
and empty input produces empty output. Each operator documents how it handles null and duplicate
ids. Intermediate tables are written to the session's shared scratch folder
(``linkgauge.sources.scratch``).
"""
