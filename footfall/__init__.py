"""footfall: Spark jobs for facility occupancy and rainfall.

The library turns stored capacity pages and rainfall-service responses into
typed occupancy and rainfall tables, matches every site to its nearest weather
station, keeps duplicate-free warehouse tables in batch or with Structured
Streaming, and reports occupancy by site, time, weekday and weather.

Layout:

* ``sources``   declared schemas, table readers, lake scans and sinks
* ``functions`` column expressions (time slots, capacity text, geodesy)
* ``operators`` reusable DataFrame operators (HTML cards, JSON responses,
  nearest-neighbour join, runs, k-means, sampling)
* ``plans``     the data work of each job as DataFrame-to-DataFrame functions
* ``streaming`` Structured Streaming versions of the loads
* ``jobs``      one function per report taking ``(spark, data_dir)``
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming", "jobs"]
