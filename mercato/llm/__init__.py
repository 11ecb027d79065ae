"""Operations for building language-model training corpora from document tables.

Each module holds one operation on DataFrames; ``queries`` applies them to a folder of
tables.  Nothing else in the library depends on this subpackage.
"""
