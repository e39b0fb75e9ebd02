"""tidewell: streaming analytics jobs on Spark.

The library turns two kinds of raw feeds into typed tables and running results:

* a drop directory where headerless CSV crime extracts land, read as a file stream
  (``tidewell.sources.files``), and
* message topics in the Kafka envelope (``tidewell.sources.topics``): free text and
  JSON person profiles.

Column-level logic lives in ``tidewell.functions``, reusable DataFrame operators in
``tidewell.operators``, stream start/stop/sink handling in ``tidewell.streaming`` and
the jobs a team runs in ``tidewell.plans``. Every transform is a plain
``DataFrame -> DataFrame`` function that works on static and streaming input alike.
"""

__version__ = "0.1.0"
