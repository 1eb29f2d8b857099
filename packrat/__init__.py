"""packrat: pack large collections of small files into key-sorted SequenceFile
archives with Spark, read them back as tables, and report on landing areas,
archives, change notifications and submitted pack jobs.

Subpackages:

* ``sources``   -- whole-file scans, SequenceFile archive readers, table loaders
* ``sinks``     -- SequenceFile archive writers and file extraction
* ``functions`` -- column expressions (path rules, POSIX rewrite, digests, UTC dates)
* ``operators`` -- DataFrame-to-DataFrame operators over the landing tables
* ``plans``     -- end-to-end pack, merge, compact and extract jobs
* ``streaming`` -- Structured Streaming jobs over notifications and landing folders
"""

import sys

__version__ = "0.1.0"


def _ship_functions_by_value() -> None:
    """Send packrat's task functions to executors by value.

    Pandas UDFs, ``mapInPandas`` functions and RDD functions defined here
    then run on workers that cannot import packrat (no ``--py-files``).
    """
    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_functions_by_value()
