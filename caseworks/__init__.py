"""caseworks: service-request (case) analytics on Spark.

The library cleans raw yearly extracts of a city's service requests, places
each request in an area polygon, and computes demand, time-to-close, channel,
place and data-quality tables as plain DataFrame functions.
"""

__version__ = "0.1.0"
