"""Support-operations analytics on Spark.

Reports over the order, IVR-response, call-leg, call-back and ticket tables of a
delivery marketplace, written as lazy DataFrame plans.  ``callscope.jobs`` holds
one batch entry point per report; ``callscope.streaming`` holds the incremental
versions.
"""

__all__ = ["jobs"]
