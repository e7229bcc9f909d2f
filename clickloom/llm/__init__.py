"""Text corpus preprocessing for language-model training.

Operators take and return DataFrames. When an operator passes input columns through, an output
column overwrites any input column of the same name, and the rest are unchanged. Nothing else in
the library depends on this package.
"""
