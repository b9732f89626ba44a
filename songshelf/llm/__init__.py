"""Operators that prepare a text corpus for training a language model. Nothing else in the library imports them.

Documents are rows with ``doc_id`` and ``text`` columns. Row-wise operators return their input with columns added,
overwriting any of the same name. Operators that work across rows return a separate DataFrame.

Task code is pickled by value, so executors need numpy, PyArrow, xxhash and tokenizers installed, but not this
package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
