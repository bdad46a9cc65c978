"""Training-data jobs over web pages, documents and embeddings.

Every operator takes and returns DataFrames. The rest of the library does not
depend on this package.
"""
