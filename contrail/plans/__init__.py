"""Flight data products built from the generic operators.

- ``silver``   raw rows to the airport dimension and the cleaned fact table
- ``gold``     the five reporting models over the star schema
- ``reports``  further traffic and delay reports over the fact table
- ``planning`` peak takeoffs per airport, connections with one stop
- ``checks``   integrity reports over stored tables
- ``network``  route-network metrics (components, hops, PageRank)
- ``estimates`` approximate distinct counts, percentiles and heavy routes
- ``learning`` a late-departure classifier and an arrival delay forecast
- ``jobs``     the rerunnable ingest, model and daily jobs
- ``incremental`` the daily load of newly delivered files
"""
