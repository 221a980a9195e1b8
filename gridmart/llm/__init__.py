"""Preparation of text corpora for training language models.

Document operators take a DataFrame with `doc_id` and `text` and ignore all other columns,
regardless of name. They share these rules, which `corpus.get_document_texts` applies:

- null text is treated as an empty string;
- rows with a null id are dropped, because no result could reference them;
- rows are deduplicated by id, keeping the lexicographically greatest text;
- empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party dependencies but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
