"""The insurance pipeline (agents, customers, policies, claims) and its reports.

Each public function of the query modules takes ``(spark, data_dir)``, reads
the raw tables under ``data_dir`` and returns a DataFrame; jobs that store
layers write them under the session's shared folder.
"""
