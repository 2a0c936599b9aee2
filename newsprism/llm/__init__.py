"""Preparation of training text for language models: near-duplicate and repeated-passage
removal, quality and toxicity filters, pseudonyms for personal data, page text extraction,
tokenisation, packing, sharding and exact vector search.

Every operator takes DataFrames and returns DataFrames; ``queries`` applies each one to the
tables of a folder.
"""
