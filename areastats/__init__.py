"""Regional population and public-health statistics on Spark.

Raw feeds (postcode directory, district population, land area, weekly deaths,
daily cases, week calendar) are cleaned into typed tables, rolled up from
districts to any geography level, and reshaped into population profiles and
date-by-area matrices.
"""

__version__ = "0.1.0"
