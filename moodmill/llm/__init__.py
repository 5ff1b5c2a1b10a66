"""Operators that prepare a text corpus for training language models.

=====================  ========================================================================
``toxicity``           scores texts by how well they compress with each of two dictionaries
``simhash``            groups near-duplicate texts
``repeats``            removes duplicate substrings
``personal_data``      detects and masks PII: addresses, phone numbers and card numbers
``secrets``            detects passwords and keys
``bpe``                encodes and decodes texts with a byte-pair vocabulary
``language_model``     scores texts with an n-gram model of the corpus
``packing``            packs documents into training sequences
``posting_lists``      runs nearest-neighbour search over vectors
``stable_hashing``     groups near-duplicate vectors
``reports``            applies each operator to the tables in a data directory
=====================  ========================================================================

The remaining modules provide helpers for these operators. The rest of the library does not
depend on this subpackage.
"""
