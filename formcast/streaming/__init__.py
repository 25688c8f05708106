"""Streaming jobs that incrementally update versioned tables as new input files arrive.

By default, a job processes all new files, stops, and returns the table's current rows. Rerunning
with the same ``output_dir`` resumes from the checkpoint there. Pass ``TriggerConfig(every=...)``
to keep the job running instead.

No job sets a watermark, because corrections can arrive weeks late and must not be dropped.
"""
