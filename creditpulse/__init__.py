"""creditpulse: credit-default analytics on Spark.

The package rolls loan-applicant histories up into one wide feature row per
application, cleans, imputes, encodes and scales those features, measures
distribution drift between populations, trains, evaluates and explains
imbalanced binary classifiers, and validates and scores feature records in
batch or as a stream. Every job is a DataFrame plan; only small fitted
statistics (vocabularies, means, model parameters) reach the Spark driver.

Layout:

- ``sources``: declared schemas for the credit tables and scoring feeds,
  readers that keep file positions, CSV sinks.
- ``functions``: Column-expression helpers (safe ratios, sentinels, p-value
  formulas) that stay inside whole-stage codegen.
- ``operators``: generic DataFrame -> DataFrame building blocks
  (aggregation specs, encoders, imputers, scalers, samplers, drift tests,
  metrics, ordered scans).
- ``plans``: the credit-specific jobs composed from those operators.
- ``streaming``: the Structured Streaming scoring job.
"""

import sys

from pyspark import cloudpickle

__all__ = ["__version__"]

__version__ = "0.1.0"

# Ship the package's pandas UDFs and partition functions to executors by
# value, so workers can run them without the package being installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
