"""Star-schema warehouse for courier operations, built on Spark DataFrames.

Subpackages:

* ``functions`` - column expressions: text cleaning, clock-text parsing,
  durations, calendar attributes, holidays, time-of-day bands.
* ``operators`` - reusable DataFrame -> DataFrame steps: surrogate keys,
  unknown members, dimension-key lookups, status-history lifecycle,
  incident burst cap, vehicle usage and package counts.
* ``sources`` - declared source schemas, scans and table sinks.
* ``plans`` - the warehouse jobs: dimension and fact builders, refresh
  jobs, audits and business reports.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
