"""Jobs over a folder of stored tables.

Each job takes ``(spark, source_dir)``, reads the tables it needs from
``source_dir`` and returns the result DataFrame with the operator's default
parameters. Panels that show chosen vehicles use the vehicle registry as the
selection; single-vehicle panels use the vehicle with the most readings.
"""
