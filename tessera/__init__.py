"""tessera: a Spark library that turns archived school-census microdata into tables.

The census arrives as ZIP archives holding ``;``-separated, Latin-1 (or UTF-8)
text with decimal commas and a header row whose layout drifts from year to
year.  The library fetches and unpacks those archives as Spark jobs, parses
staged lines into typed rows by header name, sets bad lines aside, keeps the
latest release of each census year, merges it into the stored history and
publishes the results as catalog tables, JDBC tables, partitioned Parquet or
per-municipality CSV extracts.  Every step is an ordinary DataFrame plan.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
