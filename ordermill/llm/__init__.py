"""Text preprocessing for language model training: filtering, deduplication, scanning, mixing and packing.

Every operator takes a DataFrame of documents with an integer `doc_id` and a string `text`, and follows these rules:

- Null text is treated as an empty string. A null ID is a valid ID and sorts last.
- Each row is a separate document, even if another row has the same ID, the same text or both.
- Extra columns may have any name. An operator ignores them or passes them through, overwriting only those whose
  names collide with a column it adds.
- Text is never truncated, regardless of length. Empty input produces an empty result with the usual schema.
"""
