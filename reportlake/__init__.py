"""reportlake: a Spark lakehouse for monthly wildlife-report exports.

Report portals export monthly workbooks of stranding and sighting records.
This package plans and replays the export requests, lands the raw
workbooks, decodes them into Bronze rows, types and deduplicates them into
Silver records, summarises them into Gold, and answers searches over them,
in batch or incrementally with Structured Streaming.

Modules:

* ``functions``  column expressions (cleaning, dates, keys, URLs, JSON, HTML)
* ``operators``  DataFrame-to-DataFrame operators (search, Silver, Gold, ...)
* ``sources``    readers and writers (raw store, report files, layers, fetch)
* ``plans``      end-to-end jobs over a folder of tables
* ``streaming``  Structured Streaming jobs
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Python workers may not have this package installed. Pickling its
    functions by value sends the code of every Python stage (pandas UDFs,
    ``mapInArrow`` functions) with the task, so executors need nothing
    beyond PySpark, pandas and pyarrow."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
