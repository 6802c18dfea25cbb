"""Structured Streaming jobs. Each stores its checkpoint in its output directory and resumes from it.

A job returns its stored result after processing all available input. With ``TriggerConfig(follow=...)``
it keeps running.
"""
