"""Whole jobs. Each public function takes ``(spark, base)`` - ``base`` being a folder of
Parquet tables named after their contents - and returns its result as a DataFrame."""
