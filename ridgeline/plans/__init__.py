"""Ready-made jobs over named tables; each takes ``(spark, root)`` with ``root`` a folder of ``<table>.parquet``."""
