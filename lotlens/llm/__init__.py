"""Operators that turn a document table into training data.

Every operator takes a ``documents`` DataFrame (``doc_id``, ``text`` and any
other columns) and returns a DataFrame; the functions of ``(spark, folder)``
apply them with production parameters to the whole table of a folder.

``packing``          documents into training sequences of several lengths
``byte_bpe``         byte-level BPE encoding and decoding
``near_duplicates``  groups of near-equal documents by MinHash
``order_minhash``    fingerprints sensitive to edit distance
``quality_rules``    document quality by divergence from language references
``toxicity``         toxicity by compression distance
``surrogates``       personal data replaced by consistent surrogates
``token_files``      token ids in files with Elias-Fano document boundaries
``language_id``      language by error-correcting output codes
``secret_scan``      secrets by pattern and by compression novelty
``ngram_scoring``    log probability of texts by a word-pair model of the corpus
``spelling_variants`` near-equal words and the frequent form of each
``periodic_runs``    stretches of words that repeat themselves
"""
