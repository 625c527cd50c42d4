"""innflow: lodging analytics on Spark.

Turns the operational tables of many hostels (rooms, reservations, guests,
booking API requests, channel webhooks and updates, call logs, sync jobs,
reviews, guest chat and the BI queue) into revenue and occupancy metrics,
guest segments, demand forecasts, recommendations, availability answers,
channel feeds, sentiment summaries and management alerts.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst prunes columns, pushes filters into the Parquet scan
and plans partial/final aggregation.  Python runs on executors in only two
places: sequential booking admission and the chat-session state machine.
"""

__version__ = "0.1.0"
