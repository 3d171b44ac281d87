"""Building training corpora from documents, pages, vectors and conversations.

Every operator is a function of DataFrames with its own parameters; ``queries``
applies them to whole table folders. Nothing else in the package imports this
subpackage.
"""
