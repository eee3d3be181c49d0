"""Readers and writers: the table store, uploaded files, exports and model clients."""
