"""Operators that prepare text corpora for language-model training.

Each operator takes and returns DataFrames and covers every row of its input:

* ``secret_scan``    credentials by pattern and by randomness tests
* ``ranking``        document quality learnt from preference pairs
* ``bpe``            byte-level BPE encoding and decoding
* ``warc``           web archives with a shared compression dictionary
* ``url_rules``      allow and block rules for hosts and paths
* ``quality_rules``  rule cascade over text statistics
* ``topk``           exact highest inner products
* ``line_dedup``     near-duplicate lines
* ``near_dedup``     near-duplicate documents
* ``mixing``         sampling sources to target weights

``jobs`` applies them to the tables of a data folder.
"""
