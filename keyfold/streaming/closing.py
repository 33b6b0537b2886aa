"""Windows and sessions of event time on a stream, all of them given once the input has ended.

Spark gives a window when the watermark has passed its end, so the last ones would
stay open for ever.  When all input has been read, a marker with a time beyond all
others is added to the stream.  It moves the watermark past every open window and
never closes its own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.sources.text import drain_to_table

END_OF_TIME = "9999-01-01 00:00:00"


def closed_windows(stream: DataFrame, ts: str, lateness: str, root: str, aggregate: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows of ``aggregate(stream)``, a grouping by windows or sessions of ``ts``, each once.

    Rows up to ``lateness`` behind the greatest time so far still count.
    """
    spark = stream.sparkSession
    marker = spark.range(1).select(*[(F.lit(END_OF_TIME) if f.name == ts else F.lit(None)).cast(f.dataType).alias(f.name) for f in stream.schema])
    marker.limit(0).write.mode("append").parquet(f"{root}/end")
    marked = stream.unionByName(spark.readStream.schema(stream.schema).parquet(f"{root}/end"))
    windows = aggregate(marked.withWatermark(ts, lateness))
    drain_to_table(windows, f"{root}/windows", f"{root}/checkpoint")
    marker.write.mode("append").parquet(f"{root}/end")
    drain_to_table(windows, f"{root}/windows", f"{root}/checkpoint")
    return spark.read.schema(windows.schema).parquet(f"{root}/windows")
