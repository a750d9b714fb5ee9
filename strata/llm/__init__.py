"""Operators that prepare text, pages and embeddings for language-model training.

Each module holds one operator and the query function that applies it to a folder of
tables (``documents``, ``benchmark``, ``labels``, ``pages``, ``embeddings``):

* ``decontaminate`` - benchmark passages found in documents by winnowed word fingerprints
* ``byte_bpe`` - byte-level BPE encoding and decoding by prefix dynamic programming
* ``quality`` - quality score from compression with two trained dictionaries
* ``main_text`` - article text of web pages by line-block distribution
* ``near_copies`` - near-duplicate groups by Order MinHash and banded alignment
* ``shards`` - byte-balanced shards by differencing
* ``surrogates`` - personal data replaced by keyed surrogates
* ``languages`` - language of every word and document by a conditional random field
* ``vector_links`` - near-duplicate embeddings by a pruned neighbour graph
* ``toxicity`` - abusive terms, misspelt ones included, scored in context

``words``, ``components`` and ``samples`` hold what several of them share.
"""
