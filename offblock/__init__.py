"""Flight-delay analytics on Spark: profiling, features, training and cost-based evaluation."""

__version__ = "0.1.0"
