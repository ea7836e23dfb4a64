"""Structured Streaming jobs over the ticket line feed.

Every job keeps its progress in a checkpoint folder, so a stopped query resumes where it
left off.  Output goes through ``foreachBatch`` into fresh folders per micro-batch attempt
(or per published version), and readers take the latest logged attempt of each batch, so
a replayed batch replaces its own output instead of adding to it, and nothing is deleted.
"""
