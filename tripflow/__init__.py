"""tripflow: taxi-trip analytics on Spark.

Extract, profile, clean and deduplicate trip records, tag each pickup with the
neighbourhood that contains it, compute earning rates over recent and seasonal
time cohorts and blend them with driving times to recommend the most promising
neighbourhood for a driver's position and time.

Every operator is a lazy ``DataFrame -> DataFrame`` (or ``Column -> Column``)
function built from Spark's own functions; callers own the session.
"""

__version__ = "0.1.0"
