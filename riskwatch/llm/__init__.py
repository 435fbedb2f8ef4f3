"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, each operator takes a DataFrame with ``doc_id`` and ``text``, and:

- null text is treated as empty, and invalid UTF-8 bytes as U+FFFD;
- a word is a run of characters other than space, tab, line feed, vertical tab, form feed and
  carriage return;
- texts are processed in full, regardless of length;
- every input row is a separate document, so duplicate rows produce duplicate results and rows
  sharing a ``doc_id`` are not merged;
- a null ``doc_id`` is preserved and sorts last;
- extra columns never cause name collisions: reports omit them, and functions that filter or
  rewrite documents pass them through;
- empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Serialize the NumPy helpers with each task so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
