"""Streaming jobs that incrementally process landing directories.

Each job stores its checkpoint and output in the directories it is given. Each call to `run` processes the files that
arrived since the last call and then returns, so a job can be scheduled at any interval and stopped at any point.
"""
