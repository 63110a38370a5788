"""Training-corpus preparation: cleaning, deduplicating, mixing and tokenising text.

Every operator takes and returns DataFrames. ``queries`` applies them to the
relations ``documents``, ``labels`` and ``embeddings`` of a data folder.
"""
