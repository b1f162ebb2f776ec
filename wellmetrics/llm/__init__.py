"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator with a general interface; ``jobs`` binds them to the tables of a data
folder (``documents``, ``pages``, ``benchmark``, ``embeddings``, ``labels``).

* ``licenses`` - licence notices in texts, also with small edits.
* ``archives`` - WARC files of web pages with a two-level capture index.
* ``packing`` - best-fit packing of documents into sequences under conflicts.
* ``token_counts`` - tokens per document; the latest words are remembered, not tokenised again.
* ``similar_sets`` - documents whose shingle sets are similar, as groups.
* ``languages`` - language family, then language within it.
* ``repeats`` - byte passages that occur more than once in the corpus.
* ``vectors`` - groups of nearly parallel embedding vectors.
* ``rendering`` - visible text of HTML pages.
* ``contamination`` - benchmark passages inside training documents.
* ``quality`` - quality of texts, learned from labelled ones.
* ``whitening`` - embedding vectors along the directions in which they vary most.
* ``conversation_trees`` - the beginnings that conversations share.
* ``components`` - connected components and splitting of large groups, shared by the above.
"""

import sys

from pyspark import cloudpickle

# Code of this package also runs inside Python workers; ship it with each task by value so the workers
# need not have the package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
