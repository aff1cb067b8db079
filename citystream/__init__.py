"""City telemetry analytics on Spark.

Composable ``DataFrame -> DataFrame`` operators for four device feeds (bus GPS,
traffic signals, air quality and smart meters) captured as message-log records,
plus two lookup tables (zone profiles and the route schedule).  The same
operator bodies serve batch tables and Structured Streaming inputs wherever the
semantics allow; the ordered detectors have a distributed batch form and a
stateful streaming form.
"""

from citystream.session import configure, get_session

__all__ = ["configure", "get_session"]
