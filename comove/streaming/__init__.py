"""Structured Streaming jobs that incrementally update tables as files arrive.

Each job stores its checkpoint and tables in its own workspace. Writes are tagged with the
micro-batch id and reads use the snapshot from before that micro-batch, so replaying a batch
after a restart neither loses nor duplicates rows. As with any file source, a file must be
fully written when it appears in the input folder.
"""
