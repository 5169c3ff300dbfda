"""Structured Streaming jobs over arriving pages and postings.

Every job reads a table folder as a file stream, keeps its progress and
state in a checkpoint folder, and writes through ``foreachBatch`` so each
micro-batch's output lands in a place named by its batch id. A batch that
is replayed after a stop overwrites its own output, so a restart from the
checkpoint neither loses nor repeats rows.
"""
