"""aerotab: profiling, cleaning, feature building and delay models for airline on-time data on Spark.

Subpackages:

- ``sources``: reading the flight history, subsets of it and raw landed CSV lines;
- ``functions``: column expressions (number reading, calendar features);
- ``operators``: column-parameterised DataFrame and MLlib operators;
- ``plans``: the jobs composed from them, one function per job;
- ``streaming``: Structured Streaming versions of the monitoring and ingest jobs.
"""

__version__ = "0.1.0"
