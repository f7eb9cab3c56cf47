"""lodgeflow: Spark-native customer-data pipelines for hotel groups.

The package turns the daily data work of a hotel property-management and
marketing stack into Spark DataFrame and Structured Streaming jobs:

* ``functions``  - column expressions (text, e-mail and phone cleansing,
  consent flags, data-quality rule predicates, JSON payloads, time formats);
* ``operators``  - DataFrame-to-DataFrame transforms (rule counts and row
  tags, enrichment joins, feed selection, ledger logic, file routing,
  entity versioning, skew-safe value counts, distributed ranking);
* ``sources``    - table readers, file listings, API fetchers, sinks and
  the delivery outbox;
* ``plans``      - end-to-end jobs over a folder of tables;
* ``streaming``  - the streaming forms of the feeds and loaders.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions and classes of this package that run inside tasks (Arrow batch
# functions, stream state processors, transports) are shipped by value, so
# executors need not have the package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
