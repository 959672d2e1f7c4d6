"""Spark-native analytics for user feedback on chatbot messages.

The package turns raw rating and flag events into one deduplicated feedback
table, selects rows that still need a label, labels them with a pluggable
classifier running on the executors, validates the classifier's replies and
persists, audits and reports the results, in batch or as a stream.

Modules:
    sources     reading the warehouse tables, the flat export and CSV files,
                and the sinks that append, upsert or replace tables
    functions   column expressions: text checks, reply cleaning and parsing,
                prompt rendering, keyword labels, UTC calendar helpers
    operators   DataFrame -> DataFrame building blocks (unify, dedup,
                incremental selection, classification)
    plans       end-to-end jobs and reports over a folder of tables
    streaming   Structured Streaming versions of the incremental jobs
"""

import sys

from pyspark import cloudpickle

# Code that runs on executors (classifier calls, pandas UDFs) is shipped by
# value, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
