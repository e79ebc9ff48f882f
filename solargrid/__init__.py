"""solargrid: solar yield analytics on Spark DataFrames.

The package turns hourly photovoltaic power series and yearly yield service
answers, stored for many sites and datasets, into annual, monthly, daily and
hour-of-day statistics, yield surfaces over a tilt x azimuth grid, orientation
comparisons and expected output of plants made of several module strings.

Every operator is a DataFrame -> DataFrame function built from Spark SQL
expressions, so Catalyst prunes, pushes down and plans the work; jobs in
``solargrid.plans`` wire operators to stored tables.
"""

__version__ = "0.1.0"
