"""LLM training data preparation: filtering, deduplication, mixing, tokenization, audits and search.

Every operator takes a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. All except
the source audit and search return the input rows with result columns appended. Unless documented
otherwise:

* Each row is one document and is returned exactly once, including duplicate rows and null or duplicate ids.
  Where order matters, rows are sorted by ``doc_id`` with nulls last, then by a hash of the text.
* Null text is treated as empty. Texts are never split, so each one must fit in a task's memory.
* Other columns pass through unchanged, including nulls. Result columns overwrite columns of the same name.
* Empty input produces an empty result with the usual schema.

Nothing else in the library imports this subpackage.
"""
