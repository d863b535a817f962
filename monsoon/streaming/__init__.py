"""Structured Streaming jobs over a landing folder of observation files.

Every job is restartable from its checkpoint folder: file-source progress and sink commits are
recorded there, so a stopped job resumes where it stopped, without losing or repeating rows.
"""
