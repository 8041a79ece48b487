"""The analyses.  Each public function named after its result takes
``(spark, data_dir, ...)`` and returns a lazy DataFrame; the ``build_*``
functions take DataFrames and are the composable core."""
