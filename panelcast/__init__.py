"""panelcast: explore and forecast many keyed monthly sales series at once on Spark.

Every operator is a plain function ``f(df, ...) -> DataFrame`` (usable with
``DataFrame.transform``); Python only runs inside the grouped model fits, where
Spark has already partitioned the work by series key.
"""

__version__ = "0.1.0"
