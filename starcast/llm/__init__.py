"""Text corpus preparation for language model training: filtering, deduplication, sanitisation and packing.

Throughout this package, null text is treated as empty, texts are never truncated, and empty input
produces empty output. Per-document operators are column functions, so they handle duplicate rows
consistently and cannot cause column name collisions. Other operators read only the columns they name.
"""

from pyspark import cloudpickle

import starcast

# Pickle this library by value so its code ships with each task and executors need only third-party packages.
cloudpickle.register_pickle_by_value(starcast)
