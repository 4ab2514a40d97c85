"""Batch jobs. Each reads its tables from `data_dir`, applies the operators and returns a DataFrame.

Jobs that persist output take a `work_dir`. Rerunning with the same one is idempotent: the job resumes from
the stored state without creating duplicates. Without one, it starts from scratch in the cluster's shared directory.

The `sql` directory contains equivalent DuckDB queries, which the tests use as a reference for the jobs' results.
"""
