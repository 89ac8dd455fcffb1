"""Structured Streaming jobs over the points feed.

Each job reads the loaded points as a file stream, keeps every row however
late it arrives, and folds repeated loads of a point with a streaming
``dropDuplicates`` on ``point_id`` whose state lives in the checkpoint, so a
copy arriving months later still counts once.  Results go to folders written
once per micro-batch and keyed by the batch id, so a batch replayed after a
restart overwrites its own output: no loss, no double counting.
"""
