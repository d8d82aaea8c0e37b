"""Text corpus preprocessing for language model training.

Every operator takes a DataFrame of documents with an integer ``doc_id`` and a string ``text``.
Unless its docstring says otherwise:

* each input row produces one output row, even if its id is null or duplicated, and empty input
  produces empty output;
* null text is treated as empty, and long texts are processed without truncation;
* other columns are passed through, unless overwritten by an output column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
