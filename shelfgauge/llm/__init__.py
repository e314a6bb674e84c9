"""Operators that prepare a text corpus for language model training.

All operators follow the same conventions. Output columns overwrite input columns of the same
name, and extra columns are allowed. Null text is treated as empty unless documented otherwise.
Empty input yields empty output. Materialize the input before passing it to an operator that
scans it more than once.
"""
