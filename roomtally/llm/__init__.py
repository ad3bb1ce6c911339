"""Corpus preprocessing for language model training: filtering, deduplication and mixing.

Every operator takes a DataFrame with an integer ``doc_id`` and a ``text`` column and processes the
full text. Null text is treated as empty. Added columns overwrite input columns of the same name.
The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
