"""Text preprocessing for language model training: archives, filters, deduplication, tokenization.

Unless documented otherwise, operators take a DataFrame of documents with an integer `doc_id` and a
`text` column. Null text is treated as empty, and empty input produces an empty result. Other
columns may have any name: they are ignored or passed through, and an output column overwrites an
input column of the same name. Nothing else in the library imports this package.
"""
