"""Box-office reporting on Spark.

Ticket, showing, tariff and film tables go in; admissions tax returns, daily
settlements, period summaries, sales feeds, reconciliations and audits come
out. Every report is a function from DataFrames to a DataFrame, so Catalyst
plans the whole chain and nothing passes through the driver.
"""

from marquee.sources.catalog import Catalog, load_catalog
from marquee.period import Period

__all__ = ["Catalog", "Period", "load_catalog"]
