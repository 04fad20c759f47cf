"""Job entry points. Each job takes a SparkSession and an input directory, and returns its result.

Jobs that write outputs save them under ``out_dir``, overwriting any previous run, and return
the stored rows. If ``out_dir`` is omitted, they use a new directory in shared storage.

The ``*_sql`` modules are DuckDB SQL reference implementations, independent of the Spark code.
The tests compare the results of the two.
"""

from datetime import date

# Default run dates: the extraction date, and the end of the following month of feeds.
EXTRACT_DATE = date(2024, 6, 30)
REFRESH_DATE = date(2024, 7, 31)
