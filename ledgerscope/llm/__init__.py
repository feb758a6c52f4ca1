"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface, and a ``*_job(spark, base)`` that
applies it to a folder of tables.  Functions that run in Python workers are sent by value, so
executors need numpy, pandas, pyarrow and xxhash but not this package.
"""

import sys

from ledgerscope.session import ship_by_value

ship_by_value(sys.modules[__name__])
