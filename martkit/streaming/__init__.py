"""Streaming jobs that incrementally update tables as files arrive.

Each call ingests the files that have arrived since the previous run, merges them into the job's
tables and returns the stored rows. Rerun it with the same ``output_dir``, on a schedule or in a
loop. Late data is never dropped, and the result is independent of batch boundaries, arrival order
and restarts.
"""
