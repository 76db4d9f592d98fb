"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with ``doc_id`` and ``text``, plus ``lang`` or ``source`` where required.
Extra columns never cause name conflicts. Operators that pass them through overwrite only those that share a name
with an output column. Empty input produces an empty result with the usual schema.

Nothing else in the library depends on this package.
"""
