"""End-to-end jobs over the draft-prospect tables.

Every public function here takes ``(spark, base_dir)``: the folder that holds
the tables as ``<name>.parquet``.
"""
