"""Credit-risk Spark jobs: validation, training, scoring, monitoring and delayed-label feedback."""

__version__ = "0.1.0"
