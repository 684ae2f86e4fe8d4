"""End-to-end jobs and reports over a folder of delivered tables.

Every public function here takes ``(spark, tables_dir, ...)`` and returns a
DataFrame; parameters after the folder have the defaults of the standard
report. Jobs that write take their output folder as a parameter and use a
fresh folder under the session's shared folder when none is given.
"""
