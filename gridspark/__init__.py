"""gridspark: Spark jobs for electricity-grid data.

Load, price, tariff, generation, reservoir and exchange tables are cleaned,
aggregated, analysed, forecast and modelled with the DataFrame API; landed
source records are ingested into a long record table; the service's own
monitoring, error and chat logs are scored and summarised, in batch and as
Structured Streaming jobs.
"""

import sys

__version__ = "0.2.0"


def _ship_by_value() -> None:
    """Python code of this package that runs in executors (pandas UDFs, stateful
    stream functions) travels with the task, so executors need no install."""
    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
