"""keyfold: keyed event processing on Spark.

Per-record rolling aggregates, time, session and count windows, watermarks
with allowed lateness and late-data output, an aggregating primary-key table
with a change log, and jobs that read and write text, JSON and protobuf
messages, all as DataFrame and Structured Streaming jobs.

Functions of this package that run inside Python workers (pandas functions,
per-task writers) are shipped with the job by value, so executors do not need
the package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
