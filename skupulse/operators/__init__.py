"""DataFrame transformations, one module per subject.

``cleaning`` and ``audit`` read the raw export; ``catalog``, ``activity``,
``churn``, ``risk``, ``lifecycle`` and ``sales`` read the clean
transactions or the tables derived from them; ``dedupe`` handles resent
export lines; ``approx`` holds the bounded-memory estimates and
``models`` the learned forecasts.
"""
