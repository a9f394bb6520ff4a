"""Readers and writers of trace data sets and report files."""
