"""Prepare a text corpus for language model training: filter, deduplicate, score, pack and shard.

Every operator takes a DataFrame of documents with an integer ``doc_id`` and a string ``text``.
Unless its docstring says otherwise:

- Each row is a separate document, even if it duplicates another row or its ``doc_id``.
- A null ``text`` is treated as an empty string, and a null ``doc_id`` sorts last.
- Texts are never truncated. An empty input produces an empty result.
- Other columns are passed through, including nulls. Output columns overwrite same-named inputs.
- The result does not depend on input partitioning or row order.

Nothing else in the library depends on this package.
"""
