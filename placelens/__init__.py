"""placelens: how a link's position in an email newsletter affects its clicks.

The package turns landed mail-service data (campaign listing pages, HTML
bodies and click-report pages) into a click map, one row per ad link per
campaign with its position and click metrics, and derives position reports
from a click map: statistics, rankings, comparisons, pivots, funnels, trends,
histograms and densities.

Every public function maps DataFrames to a DataFrame and runs on Spark; none
collects data to the driver.  ``placelens.queries`` wires the functions to the
landed tables of a data folder.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming", "queries"]
