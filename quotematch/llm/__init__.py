"""Jobs that prepare text for language-model training.

Each module holds one operator and, below it, the job that applies the operator to
the ``documents`` table of a folder.  Operators take and return DataFrames; no other
part of the library imports this package.
"""
