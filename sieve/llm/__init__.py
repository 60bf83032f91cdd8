"""Preparation of training text: near-duplicate search, filtering, repair and mixing.

* ``ngram_join``       documents that share most of their word n-grams
* ``vector_links``     near-equal embedding vectors, found through a flat graph
* ``chat_format``      conversations repaired to legal turn orders and rendered
* ``mixture``          token budgets per source, solved as a min-cost flow
* ``fuzzy_lines``      near-equal lines kept once in a corpus
* ``toxicity``         toxic passages by maximum-scoring segments
* ``contamination``    benchmark passages found in training text
* ``quality``          gradient-boosted trees over document statistics
* ``personal_data``    patterns and a character tagger for personal data
* ``repeated_spans``   byte spans that occur more than once in a corpus
* ``hard_negatives``   vectors of other labels that come near an anchor's positives
* ``bpe``              streaming byte-pair encoding and incremental decoding
* ``manifest``         a Merkle root for a dataset, with a witness for each row

``bytetext``, ``staging`` and ``components`` hold what they share.
"""

import sys

from pyspark import cloudpickle

# Send the functions of this package to Python workers with each job, so that
# the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
