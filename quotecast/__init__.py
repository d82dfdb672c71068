"""quotecast: price-series cleaning, modelling and forecasting as Spark DataFrame jobs.

Every operator takes and returns DataFrames keyed by series (``pair`` for daily
FX bars, ``symbol``/``interval`` for intraday bars), so the same job serves one
instrument or many thousands. The subpackages are:

- ``functions``: column expressions and NumPy kernels used inside tasks;
- ``sources``: table readers, quote payload parsing, fetching and the sinks;
- ``operators``: bar cleaning, series preparation, models, backtests, selection,
  forecasts and reports;
- ``plans``: whole jobs that read the stored tables and run the operators;
- ``streaming``: Structured Streaming versions of the ingest and scoring jobs.
"""

import sys

from pyspark import cloudpickle

# Python tasks receive this package's functions by value, so executors need not
# have it installed and the driver may run from any directory.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
