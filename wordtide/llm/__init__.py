"""Text corpus preparation for language model training.

The operators filter, deduplicate, mix, archive, tokenize and pack documents. They read only the
columns listed in their docstrings, usually ``doc_id`` and ``text``, so additional columns may have
any name. Unless documented otherwise:

- null text is treated as empty, and text is never truncated;
- each input row produces its own result, so duplicate rows produce duplicate results;
- null ids are passed through like any other id;
- empty input produces an empty result with the usual schema.

Nothing else in the library depends on this package.
"""
