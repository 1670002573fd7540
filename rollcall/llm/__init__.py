"""Prepare a text corpus for language model training, from web archives to packed sequences.

Unless an operator documents otherwise, *words* are tokens delimited by ASCII whitespace, null text
is treated as an empty string, each input row is a separate document, null IDs sort last, extra
columns are ignored, and empty input produces empty output. Nothing else in ``rollcall`` depends on
this package.
"""
