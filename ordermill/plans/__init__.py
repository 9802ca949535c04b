"""Ready-made jobs: each function takes ``(spark, data_dir)``, reads the named input tables
of that folder and returns the job's result as a DataFrame."""
