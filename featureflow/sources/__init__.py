"""Readers and writers: delimited passenger files, multi-line question
dumps, tab-separated click logs, and the prediction sink."""
