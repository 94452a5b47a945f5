"""Corpus preprocessing for LLM training: filtering, deduplication and tokenized output.

Documents are rows with an integer ``doc_id`` and a ``text``. All operators follow these rules:

- Null text is treated as an empty string, and input text is never truncated.
- ``doc_id`` may be null or non-unique. Every row counts as a document, including duplicate rows.
- Other columns are ignored, regardless of name. Operators that add columns overwrite existing
  columns of the same name, and operators that filter documents preserve the input columns.
- Empty input produces empty output with the expected schema.
"""

from tallyhouse.session import register_module_by_value

register_module_by_value(__name__)
