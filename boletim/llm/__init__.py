"""Operators that prepare text corpora for training language models.

``html_extraction``   main content extraction from web pages
``language_id``       span-level language identification
``quality``           model-based quality scoring
``language_model``    log-likelihood under a recurrent language model
``secret_scan``       credential detection in text
``line_dedup``        exact and near-duplicate line deduplication
``minhash_dedup``     near-duplicate document clustering
``embedding_dedup``   near-duplicate vector clustering by cosine similarity
``whitening``         vector whitening to unit variance in every direction
``conversation_trie`` shared conversation prefixes
``decontamination``   benchmark overlap detection
``mixing``            source mixing to target weights
``token_store``       token ids in binary shards, with lookup by key
``queries``           built-in queries over a folder of input tables

Documents are DataFrames with ``doc_id`` and ``text``. Extra columns are allowed: operators that add
columns overwrite any with the same name, and operators that filter pass them through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
