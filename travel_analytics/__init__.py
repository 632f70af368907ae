"""travel_analytics: a PySpark library for international travel data.

It builds a checked star schema from monthly border-arrival records, their code
lists, city temperatures and an airline directory, and answers questions about
where tourists come from, how they enter and how visits follow the weather.
``travel_analytics.catalog`` holds one ready-to-run function per query.
"""

__version__ = "0.1.0"
