"""Operators that turn raw documents into training data for language models.

Each takes a DataFrame with an integer ``doc_id`` column and a ``text`` column. Most scan the input
more than once and recompute it after executor loss, so pass a materialized table. All operators
handle edge cases the same way:

- Null text is treated as empty, and long texts are processed without truncation.
- "Earlier" means a smaller ``doc_id``. Null ids sort last, and different texts with the same id are
  ordered by text hash, so ordering is independent of the physical row order.
- Rows with the same id and text are treated as one document: each row gets that document's
  result, and they are not flagged as duplicates of each other.
- Empty input produces an empty result with the usual schema.
- Extra columns may have any name or type. Operators that return their input rows pass these
  columns through, overwriting only those whose names collide with an output column.
"""
