"""Operators that turn a raw text corpus into training data for language models.

They take `documents` with the columns doc_id and text (plus lang or source where documented), or
`embeddings` with vec_id, embedding and label. Nothing else in playshelf depends on this package.
"""
