"""Operators that turn a raw text corpus into training data for language models.

They work on *document tables* with the columns ``doc_id bigint`` and ``text string``. These rules
apply to all of them; see each operator's docstring for its specific behavior.

* Null text is treated as empty. Texts are never truncated, regardless of length.
* A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
  carriage return.
* A null ``doc_id`` is kept, and sorts last when selecting the smallest id.
* Rows with the same id and fully duplicated rows are treated as separate documents.
* Extra columns, regardless of name, are ignored by reporting operators and passed through
  unchanged by filtering operators.
* Empty input produces an empty result with the usual schema.
"""
