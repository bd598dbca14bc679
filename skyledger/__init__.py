"""skyledger: airline booking and operations data on Spark.

The package generates, validates, changes and reports on nine related
airline tables (airports, aircraft, crew, passengers, reservations,
flights, tickets, bags and crew assignments) plus a ticket change feed.
Every job is a DataFrame plan: operators take DataFrames and return
DataFrames, and only the job layer (``skyledger.jobs``) touches paths.
"""

__all__ = ["jobs", "model"]
