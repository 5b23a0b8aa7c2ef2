"""Whole jobs over a data folder holding ``members``, ``claims`` and ``score_requests``.

Each public function here takes ``(spark, data_dir)``, reads the tables it
needs, runs the operators, writes whatever the job must keep under the
shared work folder, and returns its result as a DataFrame.
"""
