"""Structured Streaming: sinks for changelogs and tables, runners, and jobs."""
