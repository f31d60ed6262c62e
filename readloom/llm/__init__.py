"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame of documents with an integer `doc_id` and a string `text`. Unless documented otherwise:

- there is one output row per input row, so duplicate rows are preserved and empty input produces empty output;
- null text is treated as an empty string, and a null or duplicate `doc_id` gets no special handling;
- other columns pass through unchanged, unless an output column of the same name overwrites them.
"""
