"""tripgrid: Spark jobs for a travel-listing catalog.

The package turns change feeds of listing details, reviews, score breakdowns and
price snapshots into normalized catalog tables, keeps them current with
deterministic merges, and publishes them as ad feeds, sitemaps, vector points,
duplicate pairs and store exports. Every job is a DataFrame plan; Python runs
only as Arrow-batched helpers for the few steps Spark has no built-in for
(Unicode folding, the sentence encoder, dense tile products).

Layout:
    sources/    readers for the stored tables and raw drop files
    functions/  column expressions (text cleanup, slugs, ISO times, ids)
    operators/  DataFrame -> DataFrame operators
    plans/      end-to-end jobs taking (spark, data_root)
    streaming/  incremental file-stream jobs
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship this package's Python helpers (pandas UDFs, grouped-map functions) with
# the tasks themselves, so executors need no installed copy of the package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
