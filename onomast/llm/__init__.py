"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with an integer `doc_id` and a `text` column. They read only their
documented columns, so extra columns can have any name. Filter operators preserve the input schema; the others
return the columns listed in their docstrings.
"""
