"""rallypoint: batch cleaning, merging, profiling and cohort analysis of tennis match feeds on Spark."""

__version__ = "0.1.0"
