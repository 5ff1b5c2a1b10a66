"""Streaming jobs that incrementally update tables from responses, posts and uploads.

Each job resumes from its checkpoint in the workspace and applies every batch exactly once, so
its tables do not depend on arrival order, batch sizes or restarts. By default it stops once it
has caught up; pass a ``trigger`` such as ``{"processingTime": "1 minute"}`` to keep it running.
"""
