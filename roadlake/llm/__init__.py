"""Operators that prepare a text corpus for training a language model.

They take DataFrames with at least ``doc_id`` and ``text`` and follow these conventions:

- Null text is treated as an empty string, and an empty input produces an empty result.
- Every input row produces a result, so duplicate rows produce duplicate results.
- Other columns are ignored, regardless of name, unless an operator documents that it keeps them.
- Text is never truncated. A task holds a few megabytes of text at a time, or one larger document.

Nothing else in the library imports this package.
"""
