"""Operators that prepare a text corpus for training a language model.

All operators take a DataFrame with doc_id and text columns and handle edge cases consistently:

* Null text is treated as empty. Text is never truncated, regardless of length.
* Every row is a document, even if its doc_id is null or duplicated. Rows with the same doc_id and
  text get the same result.
* Empty input produces an empty result with the usual schema.
* Extra columns may have any name. Operators that return a report ignore them, and operators
  that return documents pass them through unchanged.

Nothing else in the library imports this package.
"""
