"""Stock-clearance auctions and store site selection on Apache Spark."""

__version__ = "0.1.0"
