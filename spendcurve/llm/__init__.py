"""Text corpus preparation for language-model training.

extraction       main-content extraction from web pages, using a graphical model over the DOM
language         word and document language identification, using a conditional random field
quality          quality scoring with supervised subword embeddings
secrets          credential detection in every file version, scanning once per content and rule
exact_dedup      exact deduplication, using an extendible hash index on shared files
jaccard_join     near-duplicate detection: MinHash with Bayesian pruning and exact verification
substring_dedup  substring deduplication, using suffix arrays built with external induced sorting
mixing           source mixing to target weights, with assignment to shuffled shards
packing          document packing into sequences of several allowed lengths
neighbours       nearest-neighbour search, using a permutation index
queries          each operator applied to its stored table

Operators read only the columns they reference, so other columns may have any name. Nothing else
in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize the numpy code with its tasks, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
