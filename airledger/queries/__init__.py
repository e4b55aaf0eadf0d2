"""All jobs and reports, exposed as functions of `(spark, sf_dir)`, where `sf_dir` is an export directory.

Reports are computed directly from the export. Jobs run end to end in a sandbox: the input is landed
as files, the target tables are copied to a temporary store, the job runs, and the result is read
back from its output. The export itself is never modified.
"""
