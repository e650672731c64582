"""Preparation of text corpora for language-model training.

Operators over a table of documents (``doc_id, text, lang, source, n_chars``),
crawled pages and embeddings: toxicity scores, line, passage and near-duplicate
removal, license scans, web archives, source mixing, quality rules and byte-level
BPE. ``jobs`` has one query per operator.

Functions of this package that run inside tasks are shipped by value, so the
cluster's workers need numpy and pyarrow but no install of this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
