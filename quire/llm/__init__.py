"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a table of documents, pages or vectors,
and the small functions that apply it to a folder of tables.  Every operator
takes and returns DataFrames and works on whole tables.
"""
