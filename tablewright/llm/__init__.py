"""Prepare text corpora for training language models: filter, deduplicate, decontaminate, tokenize and pack.

Most operators take a DataFrame of documents with `doc_id` and `text` columns, and return it with additional
columns. Unless documented otherwise, they all handle edge cases the same way:

- Null text is treated as empty, and invalid UTF-8 bytes are decoded as U+FFFD. Text is never truncated.
- Every input row produces one output row, even if its `doc_id` is null or duplicated.
- Other columns pass through. An existing column with the same name as an output column is overwritten.
- An empty DataFrame produces an empty DataFrame with the usual output schema.

Nothing else in the library imports this package.
"""
