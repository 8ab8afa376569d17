"""Data I/O: schema definitions, input directories, the store, CSV and scratch storage."""
