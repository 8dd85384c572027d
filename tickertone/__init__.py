"""tickertone: forum comments to stock signals to back-tested portfolios, on Spark.

The library is a set of DataFrame -> DataFrame operators (``tickertone.operators``),
readers and writers for the tables they exchange (``tickertone.sources``), column
expressions they share (``tickertone.functions``), end-to-end jobs that read a data
folder and compose the operators (``tickertone.plans``) and the same logic run as
Structured Streaming queries (``tickertone.streaming``).
"""

__version__ = "0.1.0"
