"""zonedemand: find where and when located, timestamped activity runs above its local norm.

Built on Spark DataFrames, Structured Streaming and MLlib. Trips (or any table of
located, timed events) are counted per zone and recurring calendar slot, each slot is
labelled against its zone's own mean, classifiers are trained on the labels, and
stored linear models score request tables and streams. Service request logs and
metric samples are summarised with the same machinery.

Subpackages:

* ``functions``  - column expressions shared by every path (calendar, rounding, sigmoid).
* ``operators``  - DataFrame-to-DataFrame transforms (demand cells, scoring, metrics,
  messages, monitoring, training).
* ``sources``    - readers and writers (CSV, Parquet, Delta, object stores, output audit).
* ``streaming``  - Structured Streaming jobs (per-batch cell counts, roll-up, scoring).
* ``plans``      - named analyses over a folder of tables and the end-to-end jobs.
"""

__version__ = "0.1.0"
