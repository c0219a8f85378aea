"""Text corpus preprocessing for language-model training: filter, deduplicate, mix and pack.

Document operators read ``doc_id`` and ``text``; page operators read ``page_id``, ``url`` and
``html``. Unless documented otherwise, an operator ignores all other columns regardless of name,
treats null text as empty, decodes invalid UTF-8 as U+FFFD, never truncates text, returns one row
per input row (including duplicates and null ids), and returns no rows for empty input.
"""
