"""Ready-made jobs.  Each ``name(spark, data_dir, ...)`` reads the landed tables in
``data_dir`` and returns its result as a DataFrame; ``run_*`` variants also write
the result where the job's output is a file."""
